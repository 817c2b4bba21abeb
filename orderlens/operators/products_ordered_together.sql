-- Pairs of products held together by two or more orders, with their lift.
WITH cur_items AS (
  SELECT * FROM staged_order_items QUALIFY row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST) = 1),
held AS (SELECT DISTINCT order_id, product_id FROM cur_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
holding AS (SELECT product_id, count(*) AS orders FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together
  FROM held a JOIN held b ON a.order_id = b.order_id AND a.product_id < b.product_id
  GROUP BY 1, 2 HAVING count(*) >= 2)
SELECT product_a, product_b, orders_together, a.orders AS orders_a, b.orders AS orders_b,
       orders_together::DOUBLE * (SELECT count(DISTINCT order_id) FROM held) / (a.orders::DOUBLE * b.orders) AS lift
FROM pairs JOIN holding a ON a.product_id = product_a JOIN holding b ON b.product_id = product_b
