SELECT entity, field_name, count(*) AS record_count, count(DISTINCT source_file) AS file_count,
    min(ingested_at) AS first_ingested_at, max(ingested_at) AS last_ingested_at
FROM (
    SELECT *, unnest(if(len(names) > 0, names, [NULL])) AS field_name
    FROM (
        SELECT *,
            list_distinct(json_keys(if(json_valid(_rescued_data), _rescued_data, '{}'))) AS names
        FROM cleaned_records
        WHERE _rescued_data IS NOT NULL
    )
)
GROUP BY ALL
