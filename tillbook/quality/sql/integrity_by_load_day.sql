-- Takes every table as it stood on every load day, and runs the checks on each copy.
WITH days AS (SELECT DISTINCT ingested_at::DATE AS load_date FROM cleaned_records),
c AS (
    SELECT DISTINCT * EXCLUDE (source_file, ingested_at, broken)
    FROM days JOIN cleaned_customers ON ingested_at::DATE <= load_date
),
p AS (
    SELECT DISTINCT * EXCLUDE (source_file, ingested_at, broken)
    FROM days JOIN cleaned_products ON ingested_at::DATE <= load_date
),
o AS (SELECT * FROM days JOIN arrived_orders ON arrived_at::DATE <= load_date),
l AS (SELECT * FROM days JOIN arrived_order_items ON arrived_at::DATE <= load_date),
violations(load_date, check_name) AS (
    SELECT load_date, 'duplicate_customer_keys'
    FROM c GROUP BY load_date, customer_id HAVING count(*) > 1
    UNION ALL
    SELECT load_date, 'duplicate_product_keys'
    FROM p GROUP BY load_date, product_id HAVING count(*) > 1
    UNION ALL
    SELECT load_date, 'duplicate_order_keys'
    FROM o GROUP BY load_date, order_id HAVING count(*) > 1
    UNION ALL
    SELECT load_date, 'duplicate_order_line_keys'
    FROM l GROUP BY load_date, order_id, line_number HAVING count(*) > 1
    UNION ALL
    SELECT load_date, 'orders_without_customers' FROM o ANTI JOIN c USING (load_date, customer_id)
    UNION ALL
    SELECT load_date, 'lines_without_orders' FROM l ANTI JOIN o USING (load_date, order_id)
    UNION ALL
    SELECT load_date, 'lines_without_products' FROM l ANTI JOIN p USING (load_date, product_id)
    UNION ALL
    SELECT load_date, 'orders_without_lines' FROM o ANTI JOIN l USING (load_date, order_id)
    UNION ALL
    SELECT load_date, 'orders_before_customer_creation'
    FROM o JOIN c USING (load_date, customer_id) WHERE order_timestamp < created_at
)
SELECT load_date, check_name, coalesce(found, 0) AS violation_count,
    violation_count - lag(violation_count, 1, 0) OVER (PARTITION BY check_name ORDER BY load_date)
        AS count_change
FROM (
    SELECT load_date, unnest((SELECT list(check_name) FROM silver_integrity_checks)) AS check_name
    FROM days
)
LEFT JOIN (SELECT *, count(*) AS found FROM violations GROUP BY ALL) USING (load_date, check_name)
