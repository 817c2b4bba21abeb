-- (order_id, updated_at) keys held by more than one staged row.
SELECT order_id, updated_at, count(*) AS rows FROM staged_orders
GROUP BY order_id, updated_at HAVING count(*) > 1
