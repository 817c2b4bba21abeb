-- Pending current orders per customer, with the customer's name.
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
SELECT c.customer_id, s.customer_name, c.count FROM (
  SELECT customer_id, count(*) AS count FROM cur WHERE status = 'PENDING' GROUP BY customer_id) c
LEFT JOIN src_customers s ON s.customer_id = c.customer_id
