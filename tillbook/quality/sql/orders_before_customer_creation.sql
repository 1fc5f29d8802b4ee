SELECT order_id, customer_id, order_status, order_timestamp, created_at
FROM silver_orders JOIN silver_customers USING (customer_id)
WHERE order_timestamp < created_at
