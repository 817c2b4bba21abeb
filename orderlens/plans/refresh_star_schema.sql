-- Fact partitions that differ between the loads before 2025 and all loads.
WITH moments AS (SELECT * FROM (VALUES ('old'), ('new')) v(m)),
cur AS (
  SELECT * FROM staged_orders JOIN moments ON m = 'new' OR extract_timestamp < TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (
    PARTITION BY m, order_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, status DESC NULLS LAST,
             delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST, order_date DESC NULLS LAST) = 1),
cur_items AS (
  SELECT * FROM staged_order_items JOIN moments ON m = 'new' OR extract_timestamp < TIMESTAMP '2025-01-01'
  QUALIFY row_number() OVER (
    PARTITION BY m, order_item_id
    ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST, product_id DESC NULLS LAST,
             order_id DESC NULLS LAST, quanity DESC NULLS LAST) = 1),
per AS (SELECT m, order_id, product_id, sum(quanity) AS q FROM cur_items GROUP BY m, order_id, product_id),
fact AS (
  SELECT o.m, o.order_id, o.order_date, o.delivery_date, o.customer_id, p.product_id, o.status,
         coalesce(p.q, 0) AS quantity, o.updated_at
  FROM cur o LEFT JOIN per p ON p.order_id = o.order_id AND p.m = o.m),
routed AS (
  SELECT *, CASE WHEN year(delivery_date) BETWEEN 2022 AND 2025 THEN CAST(year(delivery_date) AS VARCHAR)
                 ELSE 'default' END AS partition FROM fact),
differing AS (
  SELECT partition, count(*) FILTER (WHERE m = 'new') AS new, count(*) FILTER (WHERE m = 'old') AS old
  FROM routed
  GROUP BY partition, order_id, order_date, delivery_date, customer_id, product_id, status, quantity, updated_at),
held AS (SELECT partition, count(*) AS n FROM routed WHERE m = 'new' GROUP BY partition)
SELECT partition, count(*) FILTER (WHERE old > new) AS rows_removed, count(*) FILTER (WHERE new > old) AS rows_added,
       coalesce(any_value(n), 0) AS rows
FROM differing LEFT JOIN held USING (partition) WHERE old <> new GROUP BY partition
