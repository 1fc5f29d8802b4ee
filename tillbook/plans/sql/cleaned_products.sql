-- Every raw record, cleaned, with its lineage and the names of the rules it breaks.
SELECT *, list_filter([
    if(length(category) > 0, NULL, 'valid_category'),
    if(currency = 'EUR', NULL, 'valid_currency'),
    if(list_price > 0, NULL, 'valid_price'),
    if(length(product_id) > 0, NULL, 'valid_product_id'),
    if(length(product_name) > 0, NULL, 'valid_product_name'),
    if(_rescued_data IS NULL, NULL, 'valid_source_schema')
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT
        trim(product_id, ' ') AS product_id,
        trim(product_name, ' ') AS product_name,
        trim(category, ' ') AS category,
        try_cast(regexp_extract(list_price, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS DECIMAL(10, 2))
            AS list_price,
        upper(trim(currency, ' ')) AS currency,
        _rescued_data,
        source_file,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at
    FROM raw_products
)
