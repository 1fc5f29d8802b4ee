SELECT
    dataset,
    count(entity) AS candidate_rows,
    count(*) FILTER (len(broken) > 0) AS violating_rows,
    failed_rules,
    failed_rules = '' AS published
FROM (
    SELECT dataset,
        coalesce(string_agg(rule, ',' ORDER BY rule) FILTER (violation_count > 0), '') AS failed_rules
    FROM rule_report
    GROUP BY dataset
)
LEFT JOIN silver_records ON dataset = 'silver_' || entity
GROUP BY dataset, failed_rules
