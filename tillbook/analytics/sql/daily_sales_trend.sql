SELECT *,
    (sum(net_sales_amount) OVER (days RANGE INTERVAL 6 DAYS PRECEDING))::DECIMAL(28, 2) AS sales_7d,
    (sum(net_sales_amount) OVER (
        PARTITION BY sales_channel, date_trunc('month', order_date) ORDER BY order_date
    ))::DECIMAL(28, 2) AS month_to_date,
    (net_sales_amount - lag(net_sales_amount, 7) OVER days)::DECIMAL(28, 2) AS week_change
FROM (
    SELECT order_date, sales_channel, count(DISTINCT order_id) AS order_count,
        coalesce(sum(net_sales_amount), 0)::DECIMAL(28, 2) AS net_sales_amount
    FROM (
        SELECT order_date,
            unnest((SELECT list(DISTINCT sales_channel) FROM trusted_sales_lines)) AS sales_channel
        FROM sales_days
    )
    LEFT JOIN trusted_sales_lines USING (order_date, sales_channel)
    GROUP BY ALL
)
WINDOW days AS (PARTITION BY sales_channel ORDER BY order_date)
