-- Open current orders per delivery date and status, with the date's total.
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
SELECT * FROM open_agg
