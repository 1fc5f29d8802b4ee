WITH cohorts AS (
    SELECT customer_id, min(order_month) AS cohort_month,
        count(*) OVER (PARTITION BY min(order_month)) AS cohort_size
    FROM monthly_lines
    GROUP BY customer_id
)
SELECT cohort_month, date_diff('month', cohort_month, order_month)::INTEGER AS month_offset,
    cohort_size, count(DISTINCT customer_id) AS active_customers,
    active_customers / cohort_size AS retention,
    sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount
FROM monthly_lines JOIN cohorts USING (customer_id)
GROUP BY cohort_month, month_offset, cohort_size
