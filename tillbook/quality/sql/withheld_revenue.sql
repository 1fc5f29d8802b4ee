WITH sound AS (
    SELECT customer_id, product_id,
        customer_id IN (SELECT customer_id FROM trusted_customers) AS has_customer,
        product_id IN (SELECT product_id FROM trusted_products) AS has_product,
        try_cast(quantity::DECIMAL(20, 0) * unit_price * (100 - discount_pct) * 0.01
            AS DECIMAL(18, 2)) AS amount
    FROM trusted_order_items JOIN trusted_orders USING (order_id)
    WHERE order_status = 'COMPLETED'
),
waiting(entity, key_id, amount, lacks_nothing_else) AS (
    SELECT 'customers', customer_id, amount, has_product FROM sound WHERE NOT has_customer
    UNION ALL
    SELECT 'products', product_id, amount, has_customer FROM sound WHERE NOT has_product
)
SELECT entity, key_id, count(*) AS withheld_lines,
    coalesce(sum(amount), 0)::DECIMAL(28, 2) AS withheld_amount,
    coalesce(sum(amount) FILTER (lacks_nothing_else), 0)::DECIMAL(28, 2) AS released_amount
FROM waiting
GROUP BY ALL
