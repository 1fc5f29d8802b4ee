-- Every raw record, cleaned, with its lineage and the names of the rules it breaks.
SELECT *, list_filter([
    if(discount_pct BETWEEN 0 AND 100, NULL, 'valid_discount'),
    if(line_number > 0, NULL, 'valid_line_number'),
    if(length(order_id) > 0, NULL, 'valid_order_id'),
    if(length(product_id) > 0, NULL, 'valid_product_id'),
    if(quantity > 0, NULL, 'valid_quantity'),
    if(_rescued_data IS NULL, NULL, 'valid_source_schema'),
    if(unit_price > 0, NULL, 'valid_unit_price')
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT
        trim(order_id, ' ') AS order_id,
        try_cast(regexp_extract(line_number, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS line_number,
        trim(product_id, ' ') AS product_id,
        try_cast(regexp_extract(quantity, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) AS quantity,
        try_cast(regexp_extract(unit_price, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(10, 2))
            AS unit_price,
        try_cast(regexp_extract(discount_pct, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(5, 2))
            AS discount_pct,
        _rescued_data,
        source_file,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at
    FROM raw_order_items
)
