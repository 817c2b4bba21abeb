-- Item lines per product: item versions on live PENDING orders, newest per item after the join.
SELECT product_id, count(*) AS count FROM (
  SELECT product_id, row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             product_id DESC NULLS LAST) AS rn
  FROM staged_order_items
  WHERE order_id IN (SELECT order_id FROM src_orders WHERE status = 'PENDING')) t
WHERE rn = 1
GROUP BY product_id
