-- Units and value ordered per month and product, at the price when each item was created.
WITH ids AS (
  SELECT u.product_name,
         coalesce((SELECT min(product_id) FROM src_products p WHERE p.product_name = u.product_name),
                  arg_min(u.new_product_id, (u.requested_at, u.update_id))) AS product_id
  FROM product_updates u GROUP BY u.product_name),
prices AS (
  SELECT product_id, TIMESTAMP '0001-01-01' AS since, -1 AS update_id, unity_price FROM src_products
  UNION ALL
  SELECT product_id, requested_at, update_id, unity_price FROM product_updates JOIN ids USING (product_name)),
valued AS (
  SELECT i.order_item_id, i.created_at, i.product_id, i.quanity,
         arg_max(p.unity_price, (p.since, p.update_id)) AS price
  FROM src_order_items i LEFT JOIN prices p ON p.product_id = i.product_id AND p.since <= i.created_at
  GROUP BY ALL)
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, product_id, count(*) AS order_lines,
       CAST(coalesce(sum(quanity), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(quanity * price), 0) AS DECIMAL(38,2)) AS value,
       count(*) FILTER (quanity * price IS NULL) AS unpriced_lines
FROM valued GROUP BY ALL
