-- Customer dimension.
SELECT customer_id, customer_name, is_active, customer_address, updated_at FROM src_customers
