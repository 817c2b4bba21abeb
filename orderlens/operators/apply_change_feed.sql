-- Live orders after the change feed: copies of an event are merged, then the greatest seq decides.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_id NULLS FIRST,
                                 commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) AS rn
    FROM order_change_feed) copies WHERE rn = 1),
last AS (SELECT * FROM events QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY seq DESC) = 1)
SELECT order_id, order_date, delivery_date, customer_id, status, updated_at, created_at
FROM src_orders WHERE order_id NOT IN (SELECT order_id FROM last)
UNION ALL
SELECT order_id, after.order_date, after.delivery_date, after.customer_id, after.status,
       after.updated_at, after.created_at
FROM last WHERE op <> 'D'
