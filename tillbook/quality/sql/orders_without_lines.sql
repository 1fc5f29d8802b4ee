SELECT order_id, customer_id, order_timestamp, order_status, sales_channel, currency,
    arrived_at AS waiting_since
FROM arrived_orders ANTI JOIN silver_order_items USING (order_id)
