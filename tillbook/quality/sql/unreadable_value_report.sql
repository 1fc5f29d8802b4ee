SELECT entity, column_name, raw_value, count(*) AS record_count,
    count(DISTINCT source_file) AS file_count
FROM (
    SELECT *, regexp_extract(raw_value, '^\s*([+-]?[\d.]+([eE][+-]?\d+)?)\s*$', 1) AS number
    FROM source_cells
    WHERE raw_value IS NOT NULL
)
WHERE CASE
    WHEN column_name IN ('created_at', 'order_timestamp')
        THEN try_cast(raw_value AS TIMESTAMPTZ) IS NULL
            OR NOT regexp_full_match(raw_value, '\s*\d{4}-\d\d-\d\d([T ][\d:.]+(Z|[+-][\d:]+)?)?\s*')
    WHEN column_name IN ('line_number', 'quantity')
        THEN try_cast(regexp_extract(raw_value, '^\s*([+-]?\d+)\s*$', 1) AS INTEGER) IS NULL
    WHEN column_name IN ('list_price', 'unit_price') THEN try_cast(number AS DECIMAL(10, 2)) IS NULL
    WHEN column_name = 'discount_pct' THEN try_cast(number AS DECIMAL(5, 2)) IS NULL
END
GROUP BY ALL
