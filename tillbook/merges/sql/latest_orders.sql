SELECT * EXCLUDE (_rescued_data, broken)
FROM cleaned_orders
WHERE len(broken) = 0
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY ingested_at DESC, source_file DESC, order_status DESC, order_timestamp DESC,
        customer_id DESC, sales_channel DESC
)
