SELECT order_id, customer_id, order_timestamp, order_status, sales_channel,
    count(line_number) AS line_count,
    coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(gross), 0)::DECIMAL(28, 2) AS gross_amount,
    coalesce(sum(gross - net), 0)::DECIMAL(28, 2) AS discount_amount,
    coalesce(sum(net), 0)::DECIMAL(28, 2) AS net_amount
FROM trusted_orders
LEFT JOIN (
    SELECT *, quantity::DECIMAL(20, 0) * unit_price AS gross,
        round(gross * (100 - discount_pct) * 0.01, 2) AS net
    FROM trusted_order_items
) USING (order_id)
GROUP BY ALL
