-- Per completed order: creation, first completion and hours between.
SELECT order_id, min(created_at) AS created_at,
       min(updated_at) FILTER (WHERE status = 'COMPLETED') AS completed_at,
       epoch_us(min(updated_at) FILTER (WHERE status = 'COMPLETED') - min(created_at)) / 3600000000.0 AS hours_to_complete
FROM staged_orders GROUP BY order_id
HAVING min(updated_at) FILTER (WHERE status = 'COMPLETED') IS NOT NULL
