-- Open current orders per age bucket (days since creation, as of 2026-01-01) and status.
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
aged AS (
  SELECT status, created_at, DATE '2026-01-01' - CAST(created_at AS DATE) AS age FROM cur
  WHERE status <> 'COMPLETED')
SELECT CASE WHEN created_at IS NULL THEN 'unknown'
            WHEN age >= 30 THEN '30+' WHEN age >= 14 THEN '14-29' WHEN age >= 7 THEN '7-13'
            WHEN age >= 3 THEN '3-6' ELSE '0-2' END AS age_bucket,
       status, count(*) AS order_count
FROM aged WHERE created_at IS NULL OR age >= 0
GROUP BY 1, 2
