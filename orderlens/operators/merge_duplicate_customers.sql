-- Customers whose names differ only in case and outer blanks, counted as one.
WITH first_last AS (
  SELECT customer_name,
         arg_min(new_customer_id, (requested_at, update_id)) AS first_id,
         arg_min(requested_at, (requested_at, update_id)) AS first_at,
         arg_max_null(customer_address, (requested_at, update_id)) AS last_address,
         arg_max_null(is_active, (requested_at, update_id)) AS last_active,
         arg_max(requested_at, (requested_at, update_id)) AS last_at,
         count(*) AS n
  FROM customer_updates GROUP BY customer_name),
targets AS (SELECT customer_name, min(customer_id) AS customer_id FROM src_customers GROUP BY customer_name),
merged AS (
  SELECT c.customer_id, c.customer_name,
         CASE WHEN t.customer_id IS NOT NULL THEN f.last_active ELSE c.is_active END AS is_active,
         CASE WHEN t.customer_id IS NOT NULL THEN f.last_address ELSE c.customer_address END AS customer_address,
         CASE WHEN t.customer_id IS NOT NULL THEN f.last_at ELSE c.updated_at END AS updated_at,
         CASE WHEN t.customer_id IS NOT NULL THEN -1 ELSE c.updated_by END AS updated_by,
         c.created_at, c.created_by
  FROM src_customers c
  LEFT JOIN targets t ON t.customer_id = c.customer_id AND t.customer_name IN (SELECT customer_name FROM first_last)
  LEFT JOIN first_last f ON f.customer_name = t.customer_name
  UNION ALL
  SELECT f.first_id, f.customer_name, CASE WHEN f.n = 1 THEN TRUE ELSE f.last_active END,
         f.last_address, f.last_at, -1, f.first_at, -1
  FROM first_last f WHERE f.customer_name NOT IN (SELECT customer_name FROM targets)),
named AS (
  SELECT customer_id, customer_name, CASE WHEN trim(customer_name, ' ') = '' THEN ' ' || customer_id
         ELSE upper(replace(trim(customer_name, ' '), 'ß', 'ss')) END AS match
  FROM merged),
cur_orders AS (
  SELECT * FROM staged_orders QUALIFY row_number() OVER (
    PARTITION BY order_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
             status DESC NULLS LAST, delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) = 1),
pending AS (SELECT customer_id, count(*) AS n FROM cur_orders WHERE status = 'PENDING' GROUP BY customer_id)
SELECT min(customer_id) AS customer_id, arg_min(customer_name, customer_id) AS customer_name,
       count(*) AS customers, CAST(coalesce(sum(n), 0) AS BIGINT) AS pending_orders
FROM named LEFT JOIN pending USING (customer_id) GROUP BY match
