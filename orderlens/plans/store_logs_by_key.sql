-- Rows and keys of the two staged logs.
SELECT 'orders' AS table_name, count(*) AS rows, count(DISTINCT order_id) AS keys FROM staged_orders
UNION ALL
SELECT 'order_items', count(*), count(DISTINCT order_item_id) FROM staged_order_items
