SELECT o.order_id, o.customer_id, o.order_timestamp, o.net_amount,
    CASE WHEN p.valid_from IS NULL THEN 'no_customer'
        WHEN o.order_timestamp < p.valid_from THEN 'before_history'
        ELSE 'in_period' END AS match_kind,
    p.valid_from, p.customer_name, p.country_code, p.city, c.country_code AS current_country_code
FROM order_totals o
LEFT JOIN customer_history p
    ON p.customer_id = o.customer_id AND (p.valid_to IS NULL OR p.valid_to > o.order_timestamp)
LEFT JOIN customer_history c ON c.customer_id = o.customer_id AND c.is_current
WHERE o.order_status = 'COMPLETED'
QUALIFY 1 = row_number() OVER (PARTITION BY o.order_id ORDER BY p.valid_from)
