WITH expected(entity, expected_count) AS (
    VALUES ('customers', 100::BIGINT), ('products', 25), ('orders', 1000), ('order_items', 2561)
)
SELECT 'bronze_' || entity AS dataset, count(content) AS actual_count, expected_count
FROM expected LEFT JOIN cleaned_records USING (entity)
GROUP BY ALL
UNION ALL
SELECT 'silver_' || entity, count(content), expected_count
FROM expected LEFT JOIN silver_records USING (entity)
GROUP BY ALL
