SELECT order_month, country_code, category, sales_channel,
    count(DISTINCT order_id) AS order_count, count(DISTINCT customer_id) AS customer_count,
    sum(quantity)::BIGINT AS units_sold, sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount
FROM monthly_lines
GROUP BY CUBE (order_month, country_code, category, sales_channel)
HAVING count(*) > 0
