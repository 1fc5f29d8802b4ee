WITH parents(check_name, parent_id) AS (
    SELECT 'orders_without_customers', customer_id FROM silver_customers
    UNION
    SELECT 'lines_without_orders', order_id FROM silver_orders
    UNION
    SELECT 'lines_without_products', product_id FROM silver_products
)
SELECT check_name, missing_id, child_rows, min(parent_id) AS likely_id, count(*) AS candidate_ids
FROM (
    SELECT *, upper(regexp_replace(missing_id, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g')) AS visible
    FROM missing_parent_keys
)
JOIN (
    SELECT *, upper(regexp_replace(parent_id, '[\p{Z}\p{Cc}\p{Cf}]', '', 'g')) AS visible
    FROM parents
) USING (check_name, visible)
WHERE length(visible) > 0
GROUP BY ALL
