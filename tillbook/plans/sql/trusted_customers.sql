SELECT * EXCLUDE (broken)
FROM (SELECT DISTINCT * EXCLUDE (source_file, ingested_at) FROM cleaned_customers)
QUALIFY count(*) OVER (PARTITION BY customer_id) = 1 AND len(broken) = 0
