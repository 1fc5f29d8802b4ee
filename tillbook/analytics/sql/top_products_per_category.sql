SELECT order_month, category,
    (row_number() OVER (shelf ORDER BY net_sales_amount DESC, product_id))::INTEGER AS sales_rank,
    product_id, product_name, order_count, units_sold, net_sales_amount,
    net_sales_amount / nullif(sum(net_sales_amount) OVER shelf, 0) AS category_share
FROM (
    SELECT order_month, category, product_id, product_name,
        count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units_sold,
        sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount
    FROM monthly_lines
    GROUP BY ALL
)
WINDOW shelf AS (PARTITION BY order_month, category)
QUALIFY sales_rank <= 10
