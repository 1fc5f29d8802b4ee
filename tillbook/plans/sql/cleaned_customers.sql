-- Every raw record, cleaned, with its lineage and the names of the rules it breaks.
SELECT *, list_filter([
    if(country_code IN ('NL', 'DE', 'BE', 'FR'), NULL, 'valid_country'),
    if(created_at IS NOT NULL, NULL, 'valid_created_at'),
    if(length(customer_id) > 0, NULL, 'valid_customer_id'),
    if(length(customer_name) > 0, NULL, 'valid_customer_name'),
    if(regexp_full_match(email, '(?s).+@.+\..+'), NULL, 'valid_email'),
    if(_rescued_data IS NULL, NULL, 'valid_source_schema')
], lambda name: name IS NOT NULL) AS broken
FROM (
    SELECT
        trim(customer_id, ' ') AS customer_id,
        trim(customer_name, ' ') AS customer_name,
        lower(trim(email, ' ')) AS email,
        upper(trim(country_code, ' ')) AS country_code,
        trim(city, ' ') AS city,
        CASE
            WHEN regexp_full_match(created_at, '\s*\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?)?\s*')
                THEN try_cast(created_at AS TIMESTAMP)
            WHEN regexp_full_match(created_at, '\s*\d{4}-\d\d-\d\d[T ][\d:.]+(Z|[+-][\d:]+)\s*')
                THEN try_cast(created_at AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
        END AS created_at,
        _rescued_data,
        source_file,
        ingested_at AT TIME ZONE 'UTC' AS ingested_at
    FROM raw_customers
)
