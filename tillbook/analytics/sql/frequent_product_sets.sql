-- Grows every frequent set by one product at a time, in each basket that holds it.
WITH RECURSIVE
total AS (SELECT count(DISTINCT order_id) AS baskets FROM basket_products),
found(product_ids, order_id) AS (
    SELECT [product_id], order_id FROM basket_products
    UNION ALL
    SELECT list_append(product_ids, product_id), order_id
    FROM found JOIN basket_products USING (order_id)
    WHERE product_id > product_ids[-1]
    QUALIFY count(*) OVER (PARTITION BY product_ids, product_id)
        >= (SELECT greatest(10, baskets / 2000) FROM total)
)
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS order_count,
    count(*) / (SELECT baskets FROM total) AS support
FROM found
WHERE len(product_ids) > 1
GROUP BY product_ids
