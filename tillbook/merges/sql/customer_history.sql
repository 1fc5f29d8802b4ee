WITH counted AS (
    SELECT *, json_array(customer_name, email, country_code, city, created_at)::VARCHAR AS version
    FROM cleaned_customers
    WHERE len(broken) = 0
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, ingested_at
        ORDER BY source_file DESC, customer_name DESC, email DESC, country_code DESC,
            city DESC NULLS LAST, created_at DESC
    )
),
openers AS (
    SELECT *
    FROM counted
    QUALIFY version IS DISTINCT FROM lag(version) OVER (PARTITION BY customer_id ORDER BY ingested_at)
)
SELECT customer_id, ingested_at AS valid_from,
    lead(ingested_at) OVER (PARTITION BY customer_id ORDER BY ingested_at) AS valid_to,
    valid_to IS NULL AS is_current, customer_name, email, country_code, city, created_at
FROM openers
