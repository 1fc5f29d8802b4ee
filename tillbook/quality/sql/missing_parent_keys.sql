SELECT check_name, missing_id, count(*) AS child_rows, min(arrived_at) AS waiting_since
FROM (
    SELECT 'orders_without_customers' AS check_name, customer_id AS missing_id, arrived_at
    FROM arrived_orders ANTI JOIN silver_customers USING (customer_id)
    UNION ALL
    SELECT 'lines_without_orders', order_id, arrived_at
    FROM arrived_order_items ANTI JOIN silver_orders USING (order_id)
    UNION ALL
    SELECT 'lines_without_products', product_id, arrived_at
    FROM arrived_order_items ANTI JOIN silver_products USING (product_id)
)
GROUP BY ALL
