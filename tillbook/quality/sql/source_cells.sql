-- One row per raw record and source column. An empty table gives one row that is no record.
SELECT 'customers' AS entity, source_file, source_file IS NOT NULL AS is_record,
    unnest(['customer_id', 'customer_name', 'email', 'country_code', 'city', 'created_at'])
        AS column_name,
    unnest([customer_id, customer_name, email, country_code, city, created_at])
        AS raw_value
FROM (SELECT 1) LEFT JOIN raw_customers ON true
UNION ALL
SELECT 'products' AS entity, source_file, source_file IS NOT NULL AS is_record,
    unnest(['product_id', 'product_name', 'category', 'list_price', 'currency'])
        AS column_name,
    unnest([product_id, product_name, category, list_price, currency])
        AS raw_value
FROM (SELECT 1) LEFT JOIN raw_products ON true
UNION ALL
SELECT 'orders' AS entity, source_file, source_file IS NOT NULL AS is_record,
    unnest(['order_id', 'customer_id', 'order_timestamp', 'order_status', 'sales_channel', 'currency'])
        AS column_name,
    unnest([order_id, customer_id, order_timestamp, order_status, sales_channel, currency])
        AS raw_value
FROM (SELECT 1) LEFT JOIN raw_orders ON true
UNION ALL
SELECT 'order_items' AS entity, source_file, source_file IS NOT NULL AS is_record,
    unnest(['order_id', 'line_number', 'product_id', 'quantity', 'unit_price', 'discount_pct'])
        AS column_name,
    unnest([order_id, line_number, product_id, quantity, unit_price, discount_pct])
        AS raw_value
FROM (SELECT 1) LEFT JOIN raw_order_items ON true
