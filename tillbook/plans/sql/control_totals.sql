SELECT count(*) AS completed_order_count, 812::BIGINT AS expected_completed_order_count,
    sum(amount)::DECIMAL(28, 2) AS net_sales_amount,
    181328.13::DECIMAL(18, 2) AS expected_net_sales_amount
FROM (SELECT sum(net_sales_amount) AS amount FROM gold_sales_lines GROUP BY order_id)
