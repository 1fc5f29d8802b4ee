-- The cleaned records of all four entities in one shape. Equal content means one Silver row.
SELECT 'customers' AS entity, customer_id AS key_id, NULL::INTEGER AS line_number,
    json_array(customer_id, customer_name, email, country_code, city, created_at,
        _rescued_data)::VARCHAR AS content,
    _rescued_data, broken, source_file, ingested_at
FROM cleaned_customers
UNION ALL
SELECT 'products' AS entity, product_id AS key_id, NULL::INTEGER AS line_number,
    json_array(product_id, product_name, category, list_price, currency,
        _rescued_data)::VARCHAR AS content,
    _rescued_data, broken, source_file, ingested_at
FROM cleaned_products
UNION ALL
SELECT 'orders' AS entity, order_id AS key_id, NULL::INTEGER AS line_number,
    json_array(order_id, customer_id, order_timestamp, order_status, sales_channel, currency,
        _rescued_data)::VARCHAR AS content,
    _rescued_data, broken, source_file, ingested_at
FROM cleaned_orders
UNION ALL
SELECT 'order_items' AS entity, order_id AS key_id, line_number,
    json_array(order_id, line_number, product_id, quantity, unit_price, discount_pct,
        _rescued_data)::VARCHAR AS content,
    _rescued_data, broken, source_file, ingested_at
FROM cleaned_order_items
