SELECT dataset, rule, count(entity) AS violation_count
FROM row_rules
LEFT JOIN silver_records ON dataset = 'silver_' || entity AND list_contains(broken, rule)
GROUP BY ALL
