-- Newest version per item among versions that point at a live PENDING order.
SELECT order_item_id, order_id, product_id, quanity, updated_at, extract_timestamp FROM (
  SELECT *, row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST,
             updated_by DESC NULLS LAST, created_at DESC NULLS LAST, created_by DESC NULLS LAST) AS rn
  FROM staged_order_items
  WHERE order_id IN (SELECT order_id FROM src_orders WHERE status = 'PENDING')) t
WHERE rn = 1
