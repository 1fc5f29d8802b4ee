SELECT * EXCLUDE (broken)
FROM (SELECT DISTINCT * EXCLUDE (source_file, ingested_at) FROM cleaned_products)
QUALIFY count(*) OVER (PARTITION BY product_id) = 1 AND len(broken) = 0
