SELECT customer_id, count(*) AS purchase_days, median(gap)::DOUBLE AS median_gap_days,
    max(gap)::INTEGER AS longest_gap_days,
    (max(latest) - max(order_date))::INTEGER AS silent_days,
    silent_days > longest_gap_days AS is_overdue
FROM (
    SELECT *, max(order_date) OVER () AS latest,
        order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
    FROM (SELECT DISTINCT customer_id, order_date FROM trusted_sales_lines)
)
GROUP BY customer_id
HAVING count(*) > 1
