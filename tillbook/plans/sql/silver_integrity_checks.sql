WITH conflicts AS (
    SELECT entity FROM silver_records GROUP BY entity, key_id, line_number HAVING count(*) > 1
)
SELECT *
FROM (
    VALUES
        ('duplicate_customer_keys', (SELECT count(*) FROM conflicts WHERE entity = 'customers')),
        ('duplicate_product_keys', (SELECT count(*) FROM conflicts WHERE entity = 'products')),
        ('duplicate_order_keys', (SELECT count(*) FROM conflicts WHERE entity = 'orders')),
        ('duplicate_order_line_keys', (SELECT count(*) FROM conflicts WHERE entity = 'order_items')),
        ('orders_without_customers',
            (SELECT count(*) FROM silver_orders ANTI JOIN silver_customers USING (customer_id))),
        ('lines_without_orders',
            (SELECT count(*) FROM silver_order_items ANTI JOIN silver_orders USING (order_id))),
        ('lines_without_products',
            (SELECT count(*) FROM silver_order_items ANTI JOIN silver_products USING (product_id))),
        ('orders_without_lines',
            (SELECT count(*) FROM silver_orders ANTI JOIN silver_order_items USING (order_id))),
        ('orders_before_customer_creation',
            (SELECT count(*) FILTER (order_timestamp < created_at)
             FROM silver_orders JOIN silver_customers USING (customer_id)))
) AS checks(check_name, violation_count)
ORDER BY check_name
