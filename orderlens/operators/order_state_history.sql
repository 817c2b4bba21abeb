-- States of each order with start and end: neighbouring equal versions are one state.
WITH dated AS (
  SELECT * FROM staged_orders WHERE updated_at IS NOT NULL
  QUALIFY row_number() OVER (
    PARTITION BY order_id, updated_at
    ORDER BY extract_timestamp DESC NULLS LAST, status DESC NULLS LAST,
             delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
turns AS (
  SELECT * FROM dated
  WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
  QUALIFY row_number() OVER w = 1 OR customer_id IS DISTINCT FROM lag(customer_id) OVER w
    OR delivery_date IS DISTINCT FROM lag(delivery_date) OVER w OR status IS DISTINCT FROM lag(status) OVER w)
SELECT order_id, customer_id, delivery_date, status, updated_at AS valid_from,
       lead(updated_at) OVER (PARTITION BY order_id ORDER BY updated_at) AS valid_to
FROM turns
