-- Item lines per product on live pending orders, after all order changes.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_id NULLS FIRST,
                                 commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) AS rn
    FROM order_change_feed) copies WHERE rn = 1),
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
pending AS (
  SELECT order_id FROM src_orders WHERE status = 'PENDING' AND order_id NOT IN (SELECT order_id FROM last)
  UNION ALL
  SELECT order_id FROM last WHERE op <> 'D' AND after.status = 'PENDING'),
kept AS (
  SELECT * FROM staged_order_items WHERE order_id IN (SELECT order_id FROM pending)
  QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, product_id DESC NULLS LAST) = 1)
SELECT product_id, count(*) AS count FROM kept GROUP BY product_id
