-- Units and lines per product on current items of current PENDING orders.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               status DESC NULLS LAST, delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, updated_by DESC NULLS LAST, created_at DESC NULLS LAST,
               created_by DESC NULLS LAST) AS rn
    FROM staged_orders) ranked
  WHERE rn = 1),
cur_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_item_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST,
               updated_by DESC NULLS LAST, created_at DESC NULLS LAST, created_by DESC NULLS LAST) AS rn
    FROM staged_order_items) ranked
  WHERE rn = 1)
SELECT i.product_id, CAST(coalesce(sum(i.quanity), 0) AS BIGINT) AS pending_units, count(*) AS pending_lines
FROM cur_items i WHERE i.order_id IN (SELECT order_id FROM cur WHERE status = 'PENDING')
GROUP BY i.product_id
