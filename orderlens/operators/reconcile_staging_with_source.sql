-- Orders whose current staged state and live row disagree.
WITH cur AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (
      PARTITION BY order_id
      ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
               status DESC NULLS LAST, delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST,
               order_date DESC NULLS LAST, updated_by DESC NULLS LAST, created_at DESC NULLS LAST,
               created_by DESC NULLS LAST) AS rn
    FROM staged_orders) ranked
  WHERE rn = 1)
SELECT coalesce(s.order_id, l.order_id) AS order_id,
       CASE WHEN s.order_id IS NULL THEN 'missing_in_staging'
            WHEN l.order_id IS NULL THEN 'missing_in_source'
            ELSE 'differs' END AS finding,
       s.status AS staged_status, l.status AS source_status
FROM cur s FULL OUTER JOIN src_orders l ON l.order_id = s.order_id
WHERE s.order_id IS NULL OR l.order_id IS NULL
   OR s.order_date IS DISTINCT FROM l.order_date OR s.delivery_date IS DISTINCT FROM l.delivery_date
   OR s.customer_id IS DISTINCT FROM l.customer_id OR s.status IS DISTINCT FROM l.status
   OR s.updated_at IS DISTINCT FROM l.updated_at
