-- Rows loaded per table by one extract cycle.
SELECT 'products' AS table_name, 'full' AS load_mode, count(*) AS rows_loaded FROM src_products
UNION ALL SELECT 'customers', 'full', count(*) FROM src_customers
UNION ALL SELECT 'orders', 'append', count(*) FROM src_orders
  WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders) OR created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders)
UNION ALL SELECT 'order_items', 'append', count(*) FROM src_order_items
  WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_order_items) OR created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_order_items)
