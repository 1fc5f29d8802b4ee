SELECT *,
    CASE
        WHEN last_order_date IS NULL THEN 'unsold'
        WHEN 100 * (cumulative_amount - net_sales_amount) < 80 * sum(net_sales_amount) OVER ()
            THEN 'A'
        WHEN 100 * (cumulative_amount - net_sales_amount) < 95 * sum(net_sales_amount) OVER ()
            THEN 'B'
        ELSE 'C'
    END AS abc_class
FROM (
    SELECT *, row_number() OVER best_first AS sales_rank,
        (sum(net_sales_amount) OVER best_first)::DECIMAL(28, 2) AS cumulative_amount
    FROM (
        SELECT product_id, category,
            coalesce(sum(net_sales_amount), 0)::DECIMAL(28, 2) AS net_sales_amount,
            max(order_date) AS last_order_date
        FROM trusted_products LEFT JOIN trusted_sales_lines USING (product_id, category)
        GROUP BY ALL
    )
    WINDOW best_first AS (ORDER BY net_sales_amount DESC, product_id)
)
