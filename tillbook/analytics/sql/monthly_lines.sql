SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM trusted_sales_lines
