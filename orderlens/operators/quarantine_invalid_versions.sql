-- Invalid staged item versions with the first reason that applies.
SELECT * FROM (
  SELECT order_item_id, order_id, product_id, quanity, updated_at, extract_timestamp,
         CASE WHEN order_id IS NULL THEN 'null_order'
              WHEN product_id IS NULL THEN 'null_product'
              WHEN quanity IS NULL THEN 'null_quantity'
              WHEN quanity NOT BETWEEN 0 AND 999 THEN 'quantity_range'
              WHEN updated_at IS NULL AND created_at IS NULL THEN 'no_timestamp' END AS reason
  FROM staged_order_items) t
WHERE reason IS NOT NULL
