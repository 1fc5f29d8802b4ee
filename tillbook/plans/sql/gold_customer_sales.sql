SELECT customer_id, customer_name, country_code, currency, count(*) AS order_count,
    min(first_date) AS first_order_date, max(last_date) AS last_order_date,
    sum(amount)::DECIMAL(28, 2) AS net_sales_amount
FROM (
    SELECT customer_id, customer_name, country_code, currency, order_id,
        min(order_date) AS first_date, max(order_date) AS last_date, sum(net_sales_amount) AS amount
    FROM gold_sales_lines
    GROUP BY ALL
)
GROUP BY ALL
