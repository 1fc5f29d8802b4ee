-- Adds up the numbers skipped before each delivered line.
SELECT order_id, count(*) AS delivered_lines, max(line_number) AS last_line,
    sum(skipped)::BIGINT AS missing_lines
FROM (
    SELECT *, line_number - 1
        - lag(line_number, 1, 0) OVER (PARTITION BY order_id ORDER BY line_number) AS skipped
    FROM (SELECT DISTINCT order_id, line_number FROM silver_order_items)
    WHERE length(order_id) > 0 AND line_number > 0
)
GROUP BY order_id
HAVING sum(skipped) > 0
