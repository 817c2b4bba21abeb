-- One delivery note per delivery date and customer of the open orders.
WITH cur AS (
  SELECT * FROM staged_orders
  QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, status DESC NULLS LAST,
             delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
cur_items AS (
  SELECT * FROM staged_order_items
  QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, product_id DESC NULLS LAST,
             order_id DESC NULLS LAST, quanity DESC NULLS LAST) = 1),
open_orders AS (SELECT order_id, delivery_date, customer_id FROM cur WHERE status <> 'COMPLETED'),
lines AS (
  SELECT o.delivery_date, o.customer_id, i.product_id, any_value(p.product_name) AS product_name,
         CAST(coalesce(sum(i.quanity), 0) AS BIGINT) AS units
  FROM open_orders o JOIN cur_items i USING (order_id) LEFT JOIN src_products p ON p.product_id = i.product_id
  GROUP BY ALL),
notes AS (
  SELECT delivery_date, customer_id, list(order_id ORDER BY order_id) AS order_ids
  FROM open_orders GROUP BY ALL),
note_lines AS (
  SELECT delivery_date, customer_id,
         list({'product_id': product_id, 'product_name': product_name, 'units': units}
              ORDER BY product_id NULLS FIRST) AS lines
  FROM lines GROUP BY ALL)
SELECT n.delivery_date, n.customer_id, c.customer_name, c.customer_address, n.order_ids,
       coalesce(l.lines, []) AS lines
FROM notes n
LEFT JOIN note_lines l ON l.delivery_date IS NOT DISTINCT FROM n.delivery_date
                      AND l.customer_id IS NOT DISTINCT FROM n.customer_id
LEFT JOIN src_customers c ON c.customer_id = n.customer_id
