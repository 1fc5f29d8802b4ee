-- Every raw record, cleaned, with its lineage and the names of the rules it breaks.
SELECT *, list_filter([
    if(sales_channel IN ('WEB', 'MOBILE', 'STORE'), NULL, 'valid_channel'),
    if(currency = 'EUR', NULL, 'valid_currency'),
    if(length(customer_id) > 0, NULL, 'valid_customer_id'),
    if(length(order_id) > 0, NULL, 'valid_order_id'),
    if(order_timestamp IS NOT NULL, NULL, 'valid_order_time'),
    if(_rescued_data IS NULL, NULL, 'valid_source_schema'),
    if(order_status IN ('COMPLETED', 'CANCELLED', 'PENDING'), NULL, 'valid_status')
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT
        trim(order_id, ' ') AS order_id,
        trim(customer_id, ' ') AS customer_id,
        CASE
            WHEN regexp_full_match(order_timestamp, '\s*\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\s*')
                THEN try_cast(order_timestamp AS TIMESTAMP)
            WHEN regexp_full_match(order_timestamp, '\s*\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)\s*')
                THEN try_cast(order_timestamp AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS order_timestamp,
        upper(trim(order_status, ' ')) AS order_status,
        upper(trim(sales_channel, ' ')) AS sales_channel,
        upper(trim(currency, ' ')) AS currency,
        _rescued_data,
        source_file,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at
    FROM raw_orders
)
