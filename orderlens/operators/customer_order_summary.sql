-- Current orders per customer by status, with the customer's name.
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
SELECT o.customer_id, c.customer_name,
  count(*) FILTER (WHERE status = 'PENDING') AS pending,
  count(*) FILTER (WHERE status = 'PROCESSING') AS processing,
  count(*) FILTER (WHERE status = 'REPROCESSING') AS reprocessing,
  count(*) FILTER (WHERE status = 'COMPLETED') AS completed,
  count(*) FILTER (WHERE status IS NULL OR status NOT IN ('PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED')) AS other,
  count(*) AS total
FROM cur o LEFT JOIN src_customers c ON c.customer_id = o.customer_id
GROUP BY o.customer_id, c.customer_name
