-- Amounts are worked out in millionths as whole numbers, independently of decimal rounding.
SELECT * EXCLUDE (millionths),
    try_cast((sign(millionths) * ((abs(millionths) + 5000) // 10000))::DECIMAL(30, 0) * 0.01
        AS DECIMAL(18, 2)) AS net_sales_amount
FROM (
    SELECT order_id, line_number, order_timestamp::DATE AS order_date, customer_id, customer_name,
        country_code, product_id, product_name, category, sales_channel, silver_orders.currency,
        quantity, unit_price, discount_pct,
        quantity * (unit_price * 100)::HUGEINT * (10000 - discount_pct * 100)::HUGEINT AS millionths
    FROM silver_orders
    JOIN silver_customers USING (customer_id)
    JOIN silver_order_items USING (order_id)
    JOIN silver_products USING (product_id)
    WHERE order_status = 'COMPLETED'
)
