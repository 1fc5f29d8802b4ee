-- The normal equations, from exact sums.
SELECT category, n AS line_count,
    xy / nullif(xx, 0) AS slope,
    (y - slope * x) / n AS intercept,
    slope * xy / nullif(yy, 0) AS r_squared
FROM (
    SELECT category, count(*) AS n, sum(d) / 100 AS x, sum(q) AS y,
        (n * sum(d * d) - sum(d) * sum(d)) / 10000 AS xx,
        (n * sum(d * q) - sum(d) * sum(q)) / 100 AS xy,
        n * sum(q * q) - sum(q) * sum(q) AS yy
    FROM (
        SELECT category, (discount_pct * 100)::HUGEINT AS d, quantity::HUGEINT AS q
        FROM trusted_sales_lines
    )
    GROUP BY category
)
