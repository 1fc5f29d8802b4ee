SELECT dataset, unnest(names) AS rule
FROM (
    VALUES
        ('silver_customers', [
            'valid_country', 'valid_created_at', 'valid_customer_id',
            'valid_customer_name', 'valid_email', 'valid_source_schema']),
        ('silver_products', [
            'valid_category', 'valid_currency', 'valid_price',
            'valid_product_id', 'valid_product_name', 'valid_source_schema']),
        ('silver_orders', [
            'valid_channel', 'valid_currency', 'valid_customer_id',
            'valid_order_id', 'valid_order_time', 'valid_status', 'valid_source_schema']),
        ('silver_order_items', [
            'valid_discount', 'valid_line_number', 'valid_order_id',
            'valid_product_id', 'valid_quantity', 'valid_unit_price', 'valid_source_schema'])
) AS declared(dataset, names)
