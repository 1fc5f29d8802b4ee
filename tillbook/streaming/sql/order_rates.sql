SELECT time_bucket(INTERVAL 15 MINUTES, order_timestamp) - to_minutes(earlier) AS window_start,
    sales_channel, count(*) AS order_rows,
    count(*) FILTER (order_status = 'CANCELLED') AS cancelled_rows
FROM (
    SELECT DISTINCT * EXCLUDE (source_file, ingested_at), unnest([0, 15, 30, 45]) AS earlier
    FROM cleaned_orders
    WHERE len(broken) = 0
)
GROUP BY ALL
