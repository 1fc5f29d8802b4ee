SELECT * EXCLUDE (broken)
FROM (SELECT DISTINCT * EXCLUDE (source_file, ingested_at) FROM cleaned_order_items)
QUALIFY count(*) OVER (PARTITION BY order_id, line_number) = 1 AND len(broken) = 0
