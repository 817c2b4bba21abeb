-- NOT NULL and length violations of the customer and product tables.
SELECT 'src_customers' AS table_name, 'customer_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM src_customers
UNION ALL SELECT 'src_customers', 'customer_name', 'max_length', count(*) FILTER (WHERE length(customer_name) > 500) FROM src_customers
UNION ALL SELECT 'src_customers', 'is_active', 'not_null', count(*) FILTER (WHERE is_active IS NULL) FROM src_customers
UNION ALL SELECT 'src_customers', 'customer_address', 'max_length', count(*) FILTER (WHERE length(customer_address) > 500) FROM src_customers
UNION ALL SELECT 'src_products', 'product_name', 'not_null', count(*) FILTER (WHERE product_name IS NULL) FROM src_products
UNION ALL SELECT 'src_products', 'product_name', 'max_length', count(*) FILTER (WHERE length(product_name) > 500) FROM src_products
UNION ALL SELECT 'src_products', 'barcode', 'not_null', count(*) FILTER (WHERE barcode IS NULL) FROM src_products
UNION ALL SELECT 'src_products', 'barcode', 'max_length', count(*) FILTER (WHERE length(barcode) > 26) FROM src_products
UNION ALL SELECT 'src_products', 'unity_price', 'not_null', count(*) FILTER (WHERE unity_price IS NULL) FROM src_products
