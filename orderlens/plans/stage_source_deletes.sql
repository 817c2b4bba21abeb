-- Staged keys that the live tables lack.
SELECT 'orders' AS table_name, order_id AS id, max(updated_at) AS last_updated_at FROM staged_orders
WHERE order_id NOT IN (SELECT order_id FROM src_orders) AND EXISTS (SELECT 1 FROM src_orders) GROUP BY order_id
UNION ALL
SELECT 'order_items', order_item_id, max(updated_at) FROM staged_order_items
WHERE order_item_id NOT IN (SELECT order_item_id FROM src_order_items)
  AND EXISTS (SELECT 1 FROM src_order_items) GROUP BY order_item_id
