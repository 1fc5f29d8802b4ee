-- Wrapping a value in a list makes null count as one more distinct value.
SELECT 'customers' AS entity, customer_id AS key_id, NULL::INTEGER AS line_number,
    count(*) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_name]) > 1, 'customer_name', NULL),
        if(count(DISTINCT [email]) > 1, 'email', NULL),
        if(count(DISTINCT [country_code]) > 1, 'country_code', NULL),
        if(count(DISTINCT [city]) > 1, 'city', NULL),
        if(count(DISTINCT [created_at]) > 1, 'created_at', NULL),
        if(count(DISTINCT [_rescued_data]) > 1, '_rescued_data', NULL)) AS differing_columns
FROM silver_customers
GROUP BY customer_id
HAVING count(*) > 1
UNION ALL
SELECT 'products' AS entity, product_id AS key_id, NULL::INTEGER AS line_number,
    count(*) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [product_name]) > 1, 'product_name', NULL),
        if(count(DISTINCT [category]) > 1, 'category', NULL),
        if(count(DISTINCT [list_price]) > 1, 'list_price', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [_rescued_data]) > 1, '_rescued_data', NULL)) AS differing_columns
FROM silver_products
GROUP BY product_id
HAVING count(*) > 1
UNION ALL
SELECT 'orders' AS entity, order_id AS key_id, NULL::INTEGER AS line_number,
    count(*) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [customer_id]) > 1, 'customer_id', NULL),
        if(count(DISTINCT [order_timestamp]) > 1, 'order_timestamp', NULL),
        if(count(DISTINCT [order_status]) > 1, 'order_status', NULL),
        if(count(DISTINCT [sales_channel]) > 1, 'sales_channel', NULL),
        if(count(DISTINCT [currency]) > 1, 'currency', NULL),
        if(count(DISTINCT [_rescued_data]) > 1, '_rescued_data', NULL)) AS differing_columns
FROM silver_orders
GROUP BY order_id
HAVING count(*) > 1
UNION ALL
SELECT 'order_items' AS entity, order_id AS key_id, line_number,
    count(*) AS version_count,
    concat_ws(',',
        if(count(DISTINCT [product_id]) > 1, 'product_id', NULL),
        if(count(DISTINCT [quantity]) > 1, 'quantity', NULL),
        if(count(DISTINCT [unit_price]) > 1, 'unit_price', NULL),
        if(count(DISTINCT [discount_pct]) > 1, 'discount_pct', NULL),
        if(count(DISTINCT [_rescued_data]) > 1, '_rescued_data', NULL)) AS differing_columns
FROM silver_order_items
GROUP BY order_id, line_number
HAVING count(*) > 1
