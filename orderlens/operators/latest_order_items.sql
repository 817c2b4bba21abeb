-- Current state of every order item: newest version per order_item_id.
WITH cur_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_item_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST,
               updated_by DESC NULLS LAST, created_at DESC NULLS LAST, created_by DESC NULLS LAST) AS rn
    FROM staged_order_items) ranked
  WHERE rn = 1)
SELECT * FROM cur_items
