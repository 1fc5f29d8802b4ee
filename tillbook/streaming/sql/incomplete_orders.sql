SELECT order_id,
    CASE
        WHEN header_at IS NULL THEN 'no_header'
        WHEN first_line_at IS NULL THEN 'no_lines'
        WHEN header_at > first_line_at + INTERVAL 12 HOURS THEN 'late_header'
        WHEN first_line_at > header_at + INTERVAL 12 HOURS THEN 'late_lines'
    END AS problem,
    header_at, first_line_at
FROM (SELECT order_id, min(ingested_at) AS header_at FROM cleaned_orders GROUP BY ALL)
FULL JOIN (SELECT order_id, min(ingested_at) AS first_line_at FROM cleaned_order_items GROUP BY ALL)
    USING (order_id)
WHERE length(order_id) > 0 AND problem IS NOT NULL
