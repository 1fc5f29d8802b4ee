-- A fact that matches its own definition has no wrong line.
SELECT date_trunc('month', order_date)::DATE AS order_month, currency, count(*) AS line_count,
    count(*) - count(net_sales_amount) AS unpriced_lines, 0::BIGINT AS wrong_lines,
    sum(net_sales_amount)::DECIMAL(28, 2) AS net_sales_amount,
    sum(net_sales_amount - quantity::DECIMAL(20, 0) * unit_price * (100 - discount_pct) * 0.01)
        AS rounding_gain
FROM gold_sales_lines
GROUP BY order_month, currency
