-- Order table after applying the latest request per customer and day.
WITH req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, request_date
                                 ORDER BY requested_at DESC, request_id DESC) AS rn
    FROM order_requests) t WHERE rn = 1),
targets AS (
  SELECT customer_id, order_date, min(order_id) AS target_id FROM src_orders
  WHERE status <> 'COMPLETED' GROUP BY customer_id, order_date),
matched AS (
  SELECT r.*, t.target_id FROM req r
  LEFT JOIN targets t ON t.customer_id = r.customer_id AND t.order_date = r.request_date)
SELECT o.order_id, o.order_date, o.delivery_date, o.customer_id,
       CASE WHEN m.target_id IS NOT NULL THEN m.status ELSE o.status END AS status,
       CASE WHEN m.target_id IS NOT NULL THEN m.requested_at ELSE o.updated_at END AS updated_at,
       CASE WHEN m.target_id IS NOT NULL THEN -1 ELSE o.updated_by END AS updated_by,
       o.created_at, o.created_by
FROM src_orders o LEFT JOIN matched m ON m.target_id = o.order_id
UNION ALL
SELECT new_order_id, request_date, CAST(request_date + INTERVAL 10 DAY AS DATE), customer_id, 'PENDING',
       requested_at, -1, requested_at, -1
FROM matched WHERE target_id IS NULL
