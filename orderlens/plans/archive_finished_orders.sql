-- Rows that move to the archive for each order finished before 2025.
WITH finished AS (
  SELECT order_id FROM (
    SELECT * FROM staged_orders QUALIFY row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, status DESC NULLS LAST) = 1) newest
  WHERE status = 'COMPLETED' AND updated_at < TIMESTAMP '2025-01-01'),
items AS (
  SELECT order_item_id FROM staged_order_items GROUP BY order_item_id
  HAVING bool_and(coalesce(order_id IN (SELECT order_id FROM finished), FALSE))),
moved AS (
  SELECT order_id, count(*) AS n FROM staged_order_items
  WHERE order_item_id IN (SELECT order_item_id FROM items) GROUP BY order_id)
SELECT order_id, count(*) AS order_rows, coalesce(any_value(n), 0) AS item_rows
FROM staged_orders LEFT JOIN moved USING (order_id)
WHERE order_id IN (SELECT order_id FROM finished) GROUP BY order_id
