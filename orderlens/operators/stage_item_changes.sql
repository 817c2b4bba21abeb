-- Current items of the staged log after the item change feed; deleted items are gone.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_item_id NULLS FIRST,
                                 commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) AS rn
    FROM order_item_change_feed) copies WHERE rn = 1),
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY seq DESC) = 1),
cur_items AS (
  SELECT * FROM staged_order_items QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST) = 1)
SELECT order_item_id, order_id, product_id, quanity, updated_at FROM cur_items
WHERE order_item_id NOT IN (SELECT order_item_id FROM last)
UNION ALL
SELECT order_item_id, after.order_id, after.product_id, after.quanity, after.updated_at FROM last WHERE op <> 'D'
