-- Every Gold table must carry the total of the fact.
SELECT unnest(['sales_lines', 'daily_sales', 'product_sales', 'customer_sales']) AS dataset,
    (SELECT sum(net_sales_amount) FROM gold_sales_lines) AS net_sales_amount
