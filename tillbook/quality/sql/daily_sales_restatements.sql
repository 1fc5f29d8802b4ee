SELECT *,
    (sum(added_amount) OVER (PARTITION BY order_date ORDER BY known_date))::DECIMAL(28, 2)
        AS amount_so_far,
    known_date > min(known_date) OVER (PARTITION BY order_date) AS is_restatement
FROM (
    SELECT order_date,
        greatest(l.ingested_at, o.ingested_at, c.ingested_at, p.ingested_at)::DATE AS known_date,
        count(*) AS added_lines, sum(net_sales_amount)::DECIMAL(28, 2) AS added_amount
    FROM trusted_sales_lines AS sale
    JOIN silver_records AS l
        ON l.entity = 'order_items' AND l.key_id = order_id AND l.line_number = sale.line_number
    JOIN silver_records AS o ON o.entity = 'orders' AND o.key_id = order_id
    JOIN silver_records AS c ON c.entity = 'customers' AND c.key_id = customer_id
    JOIN silver_records AS p ON p.entity = 'products' AND p.key_id = product_id
    GROUP BY ALL
)
