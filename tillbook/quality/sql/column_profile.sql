SELECT entity, column_name,
    count(*) FILTER (is_record) AS record_count,
    count(*) FILTER (is_record AND raw_value IS NULL) AS null_count,
    count(*) FILTER (regexp_full_match(raw_value, ' *')) AS blank_count,
    count(*) FILTER (regexp_matches(raw_value, '^ +[^ ]|[^ ] +$')) AS padded_count,
    count(DISTINCT raw_value) AS distinct_count,
    max(length(raw_value))::INTEGER AS max_length
FROM source_cells
GROUP BY ALL
