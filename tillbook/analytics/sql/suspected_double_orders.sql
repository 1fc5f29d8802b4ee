SELECT order_id, customer_id, order_timestamp, order_status, net_amount,
    lag(order_id) OVER alike AS previous_order_id,
    lag(order_timestamp) OVER alike AS previous_timestamp
FROM order_totals
JOIN (
    SELECT order_id, list((product_id, quantity) ORDER BY product_id, quantity) AS basket
    FROM trusted_order_items
    GROUP BY order_id
) USING (order_id)
WINDOW alike AS (PARTITION BY customer_id, basket ORDER BY order_timestamp, order_id)
QUALIFY order_timestamp <= previous_timestamp + INTERVAL 600 SECONDS
