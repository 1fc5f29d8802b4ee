SELECT * EXCLUDE (broken)
FROM (SELECT DISTINCT * EXCLUDE (source_file, ingested_at) FROM cleaned_orders)
QUALIFY count(*) OVER (PARTITION BY order_id) = 1 AND len(broken) = 0
