-- Per customer: current orders, distinct order days, mean days between consecutive order days, last order day.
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
per_day AS (
  SELECT customer_id, order_date, count(*) AS n FROM cur
  WHERE customer_id IS NOT NULL AND order_date IS NOT NULL GROUP BY customer_id, order_date),
gaps AS (
  SELECT customer_id, order_date, n,
         order_date - lag(order_date) OVER (PARTITION BY customer_id ORDER BY order_date) AS gap
  FROM per_day)
SELECT customer_id, sum(n) AS orders, count(*) AS order_days, avg(gap) AS mean_days_between,
       max(order_date) AS last_order_date
FROM gaps GROUP BY customer_id
