-- Open orders per delivery date and the value of their items at current prices.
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
per_order AS (
  SELECT o.order_id, o.delivery_date, sum(i.quanity * p.unity_price) AS value,
         count(i.order_item_id) FILTER (i.quanity IS NULL OR p.product_id IS NULL) AS unpriced
  FROM open_orders o LEFT JOIN cur_items i USING (order_id) LEFT JOIN src_products p ON p.product_id = i.product_id
  GROUP BY ALL)
SELECT delivery_date, count(*) AS open_orders, CAST(coalesce(sum(value), 0) AS DECIMAL(38,2)) AS open_value,
       CAST(sum(unpriced) AS BIGINT) AS unpriced_lines
FROM per_order GROUP BY delivery_date
