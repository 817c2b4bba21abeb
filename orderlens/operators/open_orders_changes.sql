-- Changes of the open-orders report from 2025-01-01 to 2025-07-01.
WITH known AS (
  SELECT moment, order_id, status, delivery_date
  FROM staged_orders, (VALUES (1, TIMESTAMP '2025-01-01 00:00:00'), (2, TIMESTAMP '2025-07-01 00:00:00')) m(moment, known_at)
  WHERE updated_at <= known_at
  QUALIFY row_number() OVER (
    PARTITION BY moment, order_id
    ORDER BY updated_at DESC, extract_timestamp DESC NULLS LAST, status DESC NULLS LAST,
             delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
old AS (SELECT * FROM known WHERE moment = 1 AND status <> 'COMPLETED'),
new AS (SELECT * FROM known WHERE moment = 2 AND status <> 'COMPLETED'),
sides AS (
  SELECT old.delivery_date, old.status, 1 AS open_before, 0 AS opened, 0 AS moved_in,
         CAST(new.order_id IS NULL AS INT) AS closed,
         CAST(new.order_id IS NOT NULL AND (new.status <> old.status
              OR new.delivery_date IS DISTINCT FROM old.delivery_date) AS INT) AS moved_out, 0 AS open_after
  FROM old LEFT JOIN new USING (order_id)
  UNION ALL
  SELECT new.delivery_date, new.status, 0, CAST(old.order_id IS NULL AS INT),
         CAST(old.order_id IS NOT NULL AND (new.status <> old.status
              OR new.delivery_date IS DISTINCT FROM old.delivery_date) AS INT), 0, 0, 1
  FROM new LEFT JOIN old USING (order_id))
SELECT delivery_date, status, sum(open_before) AS open_before, sum(opened) AS opened, sum(moved_in) AS moved_in,
       sum(closed) AS closed, sum(moved_out) AS moved_out, sum(open_after) AS open_after
FROM sides GROUP BY delivery_date, status
