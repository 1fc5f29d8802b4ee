-- The Silver rows of all four entities, each with the lineage of its earliest record.
SELECT *
FROM cleaned_records
QUALIFY row_number() OVER (PARTITION BY entity, content ORDER BY ingested_at, source_file) = 1
