SELECT order_id, line_number, order_date, sales_channel, product_id, quantity, unit_price,
    discount_pct, net_sales_amount, count(DISTINCT order_id) OVER stratum AS stratum_orders
FROM monthly_lines
WINDOW stratum AS (PARTITION BY order_month, sales_channel)
QUALIFY dense_rank() OVER (stratum ORDER BY sha256(order_id)) <= 20
