-- Product dimension.
SELECT product_id, product_name, barcode, CAST(unity_price AS DECIMAL(18,2)) AS unity_price, is_active, updated_at FROM src_products
