-- Data rows in each of the four exported report files.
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
open_agg AS (
  SELECT delivery_date, status, count(*) AS order_count,
         CAST(sum(count(*)) OVER (PARTITION BY delivery_date) AS DOUBLE) AS total_open
  FROM cur WHERE status <> 'COMPLETED'
  GROUP BY delivery_date, status)
SELECT 'open_orders' AS report, count(*) AS rows FROM open_agg
UNION ALL SELECT 'top_dates', least(3, count(DISTINCT delivery_date) + max(CASE WHEN delivery_date IS NULL THEN 1 ELSE 0 END)) FROM open_agg
UNION ALL SELECT 'pending_items', count(*) FROM (SELECT product_id, count(*) AS count FROM (
  SELECT product_id, row_number() OVER (
    PARTITION BY order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             product_id DESC NULLS LAST) AS rn
  FROM staged_order_items
  WHERE order_id IN (SELECT order_id FROM src_orders WHERE status = 'PENDING')) t
WHERE rn = 1
GROUP BY product_id) p
UNION ALL SELECT 'top_customers', count(DISTINCT customer_id) + max(CASE WHEN customer_id IS NULL THEN 1 ELSE 0 END)
  FROM cur WHERE status = 'PENDING'
