-- Violations per validation rule over the live tables.
SELECT 'src_customers' AS table_name, 'customer_name' AS column_name, 'not_null' AS rule, count(*) FILTER (WHERE customer_name IS NULL) AS violations FROM src_customers
UNION ALL SELECT 'src_customers', 'customer_name', 'max_length', count(*) FILTER (WHERE length(customer_name) > 500) FROM src_customers
UNION ALL SELECT 'src_customers', 'is_active', 'not_null', count(*) FILTER (WHERE is_active IS NULL) FROM src_customers
UNION ALL SELECT 'src_customers', 'customer_address', 'max_length', count(*) FILTER (WHERE length(customer_address) > 500) FROM src_customers
UNION ALL SELECT 'src_products', 'product_name', 'not_null', count(*) FILTER (WHERE product_name IS NULL) FROM src_products
UNION ALL SELECT 'src_products', 'product_name', 'max_length', count(*) FILTER (WHERE length(product_name) > 500) FROM src_products
UNION ALL SELECT 'src_products', 'barcode', 'not_null', count(*) FILTER (WHERE barcode IS NULL) FROM src_products
UNION ALL SELECT 'src_products', 'barcode', 'max_length', count(*) FILTER (WHERE length(barcode) > 26) FROM src_products
UNION ALL SELECT 'src_products', 'unity_price', 'not_null', count(*) FILTER (WHERE unity_price IS NULL) FROM src_products
UNION ALL SELECT 'src_orders', 'status', 'domain', count(*) FILTER (WHERE status IS NOT NULL AND status NOT IN ('PENDING', 'PROCESSING', 'REPROCESSING', 'COMPLETED')) FROM src_orders
UNION ALL SELECT 'src_orders', 'status', 'not_null', count(*) FILTER (WHERE status IS NULL) FROM src_orders
UNION ALL SELECT 'src_orders', 'delivery_date', 'delivery_rule', count(*) FILTER (WHERE delivery_date <> order_date + INTERVAL 10 DAY) FROM src_orders
UNION ALL SELECT 'src_orders', 'customer_id', 'foreign_key', count(*) FILTER (WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM src_customers)) FROM src_orders
UNION ALL SELECT 'src_order_items', 'order_id', 'foreign_key', count(*) FILTER (WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM src_orders)) FROM src_order_items
UNION ALL SELECT 'src_order_items', 'product_id', 'foreign_key', count(*) FILTER (WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM src_products)) FROM src_order_items
UNION ALL SELECT 'src_order_items', 'quanity', 'range', count(*) FILTER (WHERE quanity NOT BETWEEN 0 AND 999) FROM src_order_items
UNION ALL SELECT 'src_order_items', 'quanity', 'not_null', count(*) FILTER (WHERE quanity IS NULL) FROM src_order_items
