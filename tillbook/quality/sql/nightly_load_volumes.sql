WITH loaded AS (SELECT entity, source_file, ingested_at::DATE AS load_date FROM cleaned_records),
calendar AS (
    SELECT entity, unnest((
        SELECT generate_series(min(load_date), max(load_date), INTERVAL 1 DAY) FROM loaded
    ))::DATE AS load_date
    FROM (SELECT DISTINCT entity FROM loaded)
),
daily AS (
    SELECT load_date, entity, count(DISTINCT source_file) AS file_count,
        count(source_file) AS record_count
    FROM calendar LEFT JOIN loaded USING (entity, load_date)
    GROUP BY ALL
),
usual AS (
    SELECT today.load_date, entity, median(earlier.record_count) AS usual_count
    FROM daily AS today JOIN daily AS earlier USING (entity)
    WHERE today.load_date - earlier.load_date IN (7, 14, 21, 28)
    GROUP BY ALL
    HAVING count(*) = 4
)
SELECT *, (record_count < usual_count / 2) IS TRUE AS is_short
FROM daily LEFT JOIN usual USING (load_date, entity)
