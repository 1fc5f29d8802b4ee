SELECT entity, source_file, count(*) AS record_count,
    count(*) FILTER (len(broken) > 0) AS failing_records,
    count(_rescued_data) AS rescued_records,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(broken)))), ','), '')
        AS failed_rules,
    min(ingested_at) AS first_ingested_at
FROM cleaned_records
GROUP BY entity, source_file
