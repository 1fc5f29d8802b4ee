WITH completed AS (SELECT * FROM silver_orders WHERE order_status = 'COMPLETED'),
lines AS (
    SELECT
        CASE
            WHEN order_id IN (SELECT order_id FROM silver_orders) IS NOT TRUE THEN 'no_order'
            WHEN order_id IN (SELECT order_id FROM completed) IS NOT TRUE THEN 'not_completed'
            WHEN order_id IN (
                SELECT order_id FROM completed JOIN silver_customers USING (customer_id)
            ) IS NOT TRUE THEN 'no_customer'
            WHEN product_id IN (SELECT product_id FROM silver_products) IS NOT TRUE THEN 'no_product'
            ELSE 'sold'
        END AS bucket,
        try_cast(quantity::DECIMAL(20, 0) * unit_price * (100 - discount_pct) * 0.01
            AS DECIMAL(18, 2)) AS amount
    FROM silver_order_items
),
entries(bucket, lines, amount) AS (
    SELECT bucket, 1, amount FROM lines
    UNION ALL
    SELECT 'multiplied', 1, net_sales_amount FROM gold_sales_lines
    UNION ALL
    SELECT 'multiplied', -1, -amount FROM lines WHERE bucket = 'sold'
    UNION ALL
    SELECT unnest(['no_order', 'not_completed', 'no_customer', 'no_product', 'sold', 'multiplied']),
        0, 0
)
SELECT bucket, sum(lines)::BIGINT AS line_count, sum(amount)::DECIMAL(28, 2) AS net_amount
FROM entries
GROUP BY bucket
