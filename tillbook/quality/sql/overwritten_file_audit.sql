WITH paths AS (
    SELECT file_path, min(delivery_no) AS first_delivery_no, max(delivery_no) AS last_delivery_no,
        count(DISTINCT delivery_no) AS upload_count
    FROM landing_csv
    GROUP BY file_path
    HAVING upload_count > 1
),
lines AS (SELECT * FROM landing_csv JOIN paths USING (file_path)),
earliest AS (SELECT file_path, line_text FROM lines WHERE delivery_no = first_delivery_no),
latest AS (SELECT file_path, line_text FROM lines WHERE delivery_no = last_delivery_no),
added AS (FROM latest EXCEPT ALL FROM earliest),
removed AS (FROM earliest EXCEPT ALL FROM latest)
SELECT *, lines_added + lines_removed > 0 AS content_changed
FROM (
    SELECT *,
        (SELECT count(*) FROM added WHERE added.file_path = paths.file_path) AS lines_added,
        (SELECT count(*) FROM removed WHERE removed.file_path = paths.file_path) AS lines_removed
    FROM paths
)
