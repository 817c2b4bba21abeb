-- One row per distinct version with its first load time.
SELECT order_id, order_date, delivery_date, customer_id, status, updated_at, updated_by, created_at,
       created_by, min(extract_timestamp) AS extract_timestamp
FROM staged_orders
GROUP BY order_id, order_date, delivery_date, customer_id, status, updated_at, updated_by, created_at, created_by
