WITH RECURSIVE
known AS (SELECT * FROM cleaned_customers WHERE length(customer_id) > 0),
links AS (
    SELECT a.customer_id AS here, b.customer_id AS there
    FROM known AS a JOIN known AS b USING (email)
    WHERE NOT list_contains(a.broken, 'valid_email')
    UNION
    SELECT a.customer_id, b.customer_id
    FROM known AS a JOIN known AS b
        ON lower(a.customer_name) = lower(b.customer_name) AND lower(a.city) = lower(b.city)
    WHERE length(a.customer_name) > 0 AND length(a.city) > 0
),
reach(customer_id, here) AS (
    SELECT DISTINCT customer_id, customer_id FROM known
    UNION
    SELECT customer_id, there FROM reach JOIN links USING (here)
)
SELECT customer_id, min(here) AS cluster_id, count(*) AS cluster_size
FROM reach
GROUP BY customer_id
