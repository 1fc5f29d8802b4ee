WITH daily AS (
    SELECT order_date, country_code, sales_channel,
        coalesce(sum(net_sales_amount), 0)::DECIMAL(28, 2) AS net_sales_amount
    FROM (
        SELECT *, unnest((SELECT list(order_date) FROM sales_days)) AS order_date
        FROM (SELECT DISTINCT country_code, sales_channel FROM trusted_sales_lines)
    )
    LEFT JOIN trusted_sales_lines USING (order_date, country_code, sales_channel)
    GROUP BY ALL
)
SELECT *, if(net_sales_amount > baseline, 'spike', 'drop') AS direction
FROM (
    SELECT today.*, median(earlier.net_sales_amount::DECIMAL(29, 3)) AS baseline
    FROM daily AS today JOIN daily AS earlier USING (country_code, sales_channel)
    WHERE today.order_date - earlier.order_date IN (7, 14, 21, 28, 35, 42, 49, 56)
    GROUP BY ALL
    HAVING count(*) = 8
)
WHERE baseline > 0 AND (net_sales_amount > 2 * baseline OR 2 * net_sales_amount < baseline)
