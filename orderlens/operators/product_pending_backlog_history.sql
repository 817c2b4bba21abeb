-- Pending units and lines per product at the end of each day of 2025, worked out day by day.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
orders AS (
  SELECT d.day, o.order_id, o.status FROM days d JOIN staged_orders o ON o.updated_at < d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (
    PARTITION BY d.day, o.order_id
    ORDER BY o.updated_at DESC, o.extract_timestamp DESC NULLS LAST, o.status DESC NULLS LAST,
             o.delivery_date DESC NULLS LAST, o.customer_id DESC NULLS LAST) = 1),
items AS (
  SELECT d.day, i.order_id, i.product_id, i.quanity
  FROM days d JOIN staged_order_items i ON i.updated_at < d.day + INTERVAL 1 DAY
  QUALIFY row_number() OVER (
    PARTITION BY d.day, i.order_item_id
    ORDER BY i.updated_at DESC, i.extract_timestamp DESC NULLS LAST, i.product_id DESC NULLS LAST,
             i.order_id DESC NULLS LAST, i.quanity DESC NULLS LAST) = 1)
SELECT day, product_id, CAST(coalesce(sum(quanity), 0) AS BIGINT) AS pending_units, count(*) AS pending_lines
FROM items JOIN orders USING (day, order_id) WHERE status = 'PENDING'
GROUP BY day, product_id
