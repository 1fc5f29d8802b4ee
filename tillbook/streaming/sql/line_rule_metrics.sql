SELECT ingested_at::DATE AS load_date, rule, count(*) AS checked_records,
    count(*) FILTER (list_contains(broken, rule)) AS failed_records,
    failed_records / checked_records AS failure_rate
FROM cleaned_order_items JOIN row_rules ON dataset = 'silver_order_items'
GROUP BY load_date, rule
