-- Current orders with the summed quantity of their current items per product.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               status DESC NULLS LAST, delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, updated_by DESC NULLS LAST, created_at DESC NULLS LAST,
               created_by DESC NULLS LAST) AS rn
    FROM staged_orders) ranked
  WHERE rn = 1),
cur_items AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_item_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               product_id DESC NULLS LAST, order_id DESC NULLS LAST, quanity DESC NULLS LAST,
               updated_by DESC NULLS LAST, created_at DESC NULLS LAST, created_by DESC NULLS LAST) AS rn
    FROM staged_order_items) ranked
  WHERE rn = 1),
per AS (SELECT order_id, product_id, sum(quanity) AS q FROM cur_items
        WHERE order_id IS NOT NULL GROUP BY order_id, product_id),
fact AS (
  SELECT o.order_id, o.order_date, o.delivery_date, o.customer_id, p.product_id, o.status,
         CAST(coalesce(p.q, 0) AS INTEGER) AS quantity, o.updated_at
  FROM cur o LEFT JOIN per p ON p.order_id = o.order_id)
SELECT * FROM fact
