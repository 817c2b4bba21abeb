-- Counts of consecutive status changes over each order's distinct timed versions.
WITH pairs AS (SELECT DISTINCT order_id, updated_at, status FROM staged_orders WHERE updated_at IS NOT NULL),
steps AS (
  SELECT status, lag(status) OVER w AS from_status, row_number() OVER w AS n FROM pairs
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_at ASC, status ASC NULLS FIRST))
SELECT from_status, status AS to_status, count(*) AS transitions FROM steps
WHERE n > 1 AND from_status IS DISTINCT FROM status
GROUP BY from_status, status
