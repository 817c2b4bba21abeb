-- Rows whose change events are broken or disagree with the live tables of 2026-01-02.
WITH order_events AS (
  SELECT * FROM order_change_feed
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_id NULLS FIRST,
                             commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) = 1),
item_events AS (
  SELECT * FROM order_item_change_feed
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_item_id NULLS FIRST,
                             commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) = 1),
chain_order_events AS (
  SELECT *, row_number() OVER w > 1 AND before IS DISTINCT FROM lag(after) OVER w AS broken
  FROM order_events WINDOW w AS (PARTITION BY order_id ORDER BY seq)),
last_order_events AS (
  SELECT order_id, CASE WHEN op <> 'D' THEN after END AS expected FROM order_events
  WHERE commit_ts <= TIMESTAMP '2026-01-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
live_order_events AS (SELECT order_id, {'order_id': order_id, 'order_date': order_date, 'delivery_date': delivery_date, 'customer_id': customer_id, 'status': status, 'updated_at': updated_at, 'created_at': created_at} AS live FROM src_orders),
checked_order_events AS (
  SELECT 'orders' AS table_name, order_id AS id, k.broken_events, k.first_broken_seq,
         CASE WHEN l.order_id IS NULL OR l.expected IS NOT DISTINCT FROM v.live THEN 'same'
              WHEN v.live IS NULL THEN 'missing' WHEN l.expected IS NULL THEN 'unexpected'
              ELSE 'differs' END AS live_row
  FROM (SELECT order_id, count(*) FILTER (broken) AS broken_events, min(seq) FILTER (broken) AS first_broken_seq
        FROM chain_order_events GROUP BY order_id) k
  LEFT JOIN last_order_events l USING (order_id) LEFT JOIN live_order_events v USING (order_id)),
chain_item_events AS (
  SELECT *, row_number() OVER w > 1 AND before IS DISTINCT FROM lag(after) OVER w AS broken
  FROM item_events WINDOW w AS (PARTITION BY order_item_id ORDER BY seq)),
last_item_events AS (
  SELECT order_item_id, CASE WHEN op <> 'D' THEN after END AS expected FROM item_events
  WHERE commit_ts <= TIMESTAMP '2026-01-02 00:00:00'
  QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY seq DESC) = 1),
live_item_events AS (SELECT order_item_id, {'order_item_id': order_item_id, 'order_id': order_id, 'product_id': product_id, 'quanity': quanity, 'updated_at': updated_at, 'created_at': created_at} AS live FROM src_order_items),
checked_item_events AS (
  SELECT 'order_items' AS table_name, order_item_id AS id, k.broken_events, k.first_broken_seq,
         CASE WHEN l.order_item_id IS NULL OR l.expected IS NOT DISTINCT FROM v.live THEN 'same'
              WHEN v.live IS NULL THEN 'missing' WHEN l.expected IS NULL THEN 'unexpected'
              ELSE 'differs' END AS live_row
  FROM (SELECT order_item_id, count(*) FILTER (broken) AS broken_events, min(seq) FILTER (broken) AS first_broken_seq
        FROM chain_item_events GROUP BY order_item_id) k
  LEFT JOIN last_item_events l USING (order_item_id) LEFT JOIN live_item_events v USING (order_item_id))
SELECT * FROM (SELECT * FROM checked_order_events UNION ALL SELECT * FROM checked_item_events)
WHERE broken_events > 0 OR live_row <> 'same'
