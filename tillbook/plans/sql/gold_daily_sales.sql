SELECT order_date, sales_channel, currency, count(DISTINCT order_id) AS order_count,
    sum(quantity)::BIGINT AS units_sold, sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount
FROM gold_sales_lines
GROUP BY ALL
