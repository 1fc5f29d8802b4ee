SELECT order_month, category, list_amount, gross_amount, net_sales_amount,
    (list_amount - gross_amount)::DECIMAL(28, 2) AS price_gap,
    (gross_amount - net_sales_amount)::DECIMAL(28, 2) AS discount_amount,
    discounted_lines, net_sales_amount / list_amount AS realised_share
FROM (
    SELECT order_month, category,
        sum(quantity::DECIMAL(20, 0) * list_price)::DECIMAL(28, 2) AS list_amount,
        sum(quantity::DECIMAL(20, 0) * unit_price)::DECIMAL(28, 2) AS gross_amount,
        sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount,
        count(*) FILTER (discount_pct > 0) AS discounted_lines
    FROM monthly_lines JOIN trusted_products USING (product_id, category)
    GROUP BY ALL
)
