SELECT order_id, count(*) AS version_count, min(arrived_at) AS first_seen_at,
    list(arrived_at ORDER BY arrived_at)[2] AS conflict_at
FROM arrived_orders
GROUP BY order_id
HAVING count(*) > 1
