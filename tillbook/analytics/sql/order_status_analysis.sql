SELECT *, order_count / sum(order_count) OVER statuses AS order_share,
    net_amount / nullif(sum(net_amount) OVER statuses, 0) AS amount_share
FROM (
    SELECT date_trunc('month', order_timestamp)::DATE AS order_month, sales_channel, order_status,
        count(*) AS order_count, sum(net_amount)::DECIMAL(28, 2) AS net_amount
    FROM order_totals
    GROUP BY ALL
)
WINDOW statuses AS (PARTITION BY order_month, sales_channel)
