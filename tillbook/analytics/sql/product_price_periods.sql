WITH days AS (
    SELECT product_id, order_date, first(unit_price ORDER BY lines DESC, unit_price) AS unit_price,
        sum(units) AS units
    FROM (
        SELECT product_id, order_date, unit_price, count(*) AS lines, sum(quantity) AS units
        FROM trusted_sales_lines
        GROUP BY ALL
    )
    GROUP BY ALL
),
runs AS (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY order_date)
        - row_number() OVER (PARTITION BY product_id, unit_price ORDER BY order_date) AS run
    FROM days
)
SELECT product_id, min(order_date) AS first_date, max(order_date) AS last_date, unit_price,
    lag(unit_price) OVER (PARTITION BY product_id ORDER BY min(order_date)) AS previous_price,
    sum(units)::BIGINT AS units_sold
FROM runs
GROUP BY product_id, unit_price, run
