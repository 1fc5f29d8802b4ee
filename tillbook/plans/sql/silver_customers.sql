SELECT DISTINCT * EXCLUDE (source_file, ingested_at, broken) FROM cleaned_customers
