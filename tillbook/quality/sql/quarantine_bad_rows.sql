SELECT entity, key_id, line_number, array_to_string(list_sort(reasons), ',') AS reasons,
    source_file, ingested_at
FROM (
    SELECT *,
        if(count(*) OVER (PARTITION BY entity, key_id, line_number) > 1,
            list_append(broken, 'conflicting_key'), broken) AS reasons
    FROM silver_records
) AS judged
WHERE len(judged.reasons) > 0
