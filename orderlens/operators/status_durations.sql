-- Hours spent per status between consecutive distinct versions of each order.
WITH pairs AS (SELECT DISTINCT order_id, updated_at, status FROM staged_orders WHERE updated_at IS NOT NULL),
spans AS (
  SELECT order_id, status, updated_at,
         lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at ASC, status ASC NULLS FIRST) AS until
  FROM pairs),
per_order AS (
  SELECT status, order_id, sum(epoch_us(until - updated_at) / 3600000000.0) AS hours
  FROM spans WHERE until > updated_at GROUP BY status, order_id)
SELECT status, count(*) AS orders, sum(hours) AS total_hours, sum(hours) / count(*) AS avg_hours
FROM per_order GROUP BY status
