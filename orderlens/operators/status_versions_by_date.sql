-- Staged PENDING versions per delivery date, repeats included.
SELECT delivery_date, 'PENDING' AS status, count(*) AS order_count
FROM staged_orders WHERE status = 'PENDING' GROUP BY delivery_date
