-- Every date from the first to the last sale.
SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS order_date
FROM trusted_sales_lines
