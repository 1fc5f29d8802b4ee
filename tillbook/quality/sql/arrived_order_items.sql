SELECT * EXCLUDE (source_file, ingested_at, broken), min(ingested_at) AS arrived_at
FROM cleaned_order_items
GROUP BY ALL
