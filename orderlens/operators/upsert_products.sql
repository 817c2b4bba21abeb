-- Product table after merging the change batch by exact name.
WITH first_last AS (
  SELECT product_name,
         arg_min(new_product_id, (requested_at, update_id)) AS first_id,
         arg_min_null(barcode, (requested_at, update_id)) AS first_barcode,
         arg_min(requested_at, (requested_at, update_id)) AS first_at,
         arg_max_null(unity_price, (requested_at, update_id)) AS last_price,
         arg_max_null(is_active, (requested_at, update_id)) AS last_active,
         arg_max(requested_at, (requested_at, update_id)) AS last_at,
         count(*) AS n
  FROM product_updates GROUP BY product_name),
targets AS (SELECT product_name, min(product_id) AS product_id FROM src_products GROUP BY product_name)
SELECT p.product_id, p.product_name, p.barcode,
       CASE WHEN f.product_name IS NOT NULL THEN f.last_price ELSE p.unity_price END AS unity_price,
       CASE WHEN f.product_name IS NOT NULL THEN f.last_active ELSE p.is_active END AS is_active,
       CASE WHEN f.product_name IS NOT NULL THEN f.last_at ELSE p.updated_at END AS updated_at,
       CASE WHEN f.product_name IS NOT NULL THEN -1 ELSE p.updated_by END AS updated_by,
       p.created_at, p.created_by
FROM src_products p
LEFT JOIN targets t ON t.product_id = p.product_id
LEFT JOIN first_last f ON f.product_name = t.product_name
UNION ALL
SELECT f.first_id, f.product_name, f.first_barcode, f.last_price,
       CASE WHEN f.n = 1 THEN TRUE ELSE f.last_active END, f.last_at, -1, f.first_at, -1
FROM first_last f WHERE f.product_name NOT IN (SELECT product_name FROM targets)
