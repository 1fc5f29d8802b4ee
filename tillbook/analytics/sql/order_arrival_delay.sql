SELECT *, sum(order_rows) OVER (PARTITION BY sales_channel ORDER BY delay_days)
    / sum(order_rows) OVER (PARTITION BY sales_channel) AS arrived_share
FROM (
    SELECT sales_channel, (arrived_at::DATE - order_timestamp::DATE)::INTEGER AS delay_days,
        count(*) AS order_rows
    FROM arrived_orders
    WHERE order_timestamp IS NOT NULL
    GROUP BY ALL
)
