-- Order fact of the live tables after all changes of orders and items.
WITH order_events AS (
  SELECT * FROM order_change_feed
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_id NULLS FIRST,
                             commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) = 1),
item_events AS (
  SELECT * FROM order_item_change_feed
  QUALIFY row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_item_id NULLS FIRST,
                             commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) = 1),
last_order AS (SELECT * FROM order_events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1),
last_item AS (SELECT * FROM item_events QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY seq DESC) = 1),
orders AS (
  SELECT order_id, order_date, delivery_date, customer_id, status, updated_at FROM src_orders
  WHERE order_id NOT IN (SELECT order_id FROM last_order)
  UNION ALL
  SELECT order_id, after.order_date, after.delivery_date, after.customer_id, after.status, after.updated_at
  FROM last_order WHERE op <> 'D'),
items AS (
  SELECT order_id, product_id, quanity FROM src_order_items
  WHERE order_item_id NOT IN (SELECT order_item_id FROM last_item)
  UNION ALL
  SELECT after.order_id, after.product_id, after.quanity FROM last_item WHERE op <> 'D'),
sums AS (SELECT order_id, product_id, sum(quanity) AS quantity FROM items GROUP BY order_id, product_id)
SELECT o.order_id, o.order_date, o.delivery_date, o.customer_id, s.product_id, o.status,
       CAST(coalesce(s.quantity, 0) AS INTEGER) AS quantity, o.updated_at
FROM orders o LEFT JOIN sums s USING (order_id)
