SELECT customer_id, (max(max(order_date)) OVER () - max(order_date))::INTEGER AS recency_days,
    count(DISTINCT order_id) AS order_count,
    sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount
FROM trusted_sales_lines
GROUP BY customer_id
