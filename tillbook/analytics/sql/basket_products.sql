SELECT DISTINCT order_id, product_id FROM trusted_sales_lines
