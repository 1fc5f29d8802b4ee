SELECT entity, source_file, record_count, coalesce(credited, 0) AS new_records,
    record_count - new_records AS repeated_records, new_records = 0 AS is_replay
FROM (SELECT entity, source_file, count(*) AS record_count FROM cleaned_records GROUP BY ALL)
LEFT JOIN (SELECT entity, source_file, count(*) AS credited FROM silver_records GROUP BY ALL)
    USING (entity, source_file)
