-- Staged PENDING versions per customer, repeats included.
SELECT customer_id, count(*) AS pending_order_count
FROM staged_orders WHERE status = 'PENDING' GROUP BY customer_id
