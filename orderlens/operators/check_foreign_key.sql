-- Live item rows whose order or product reference has no parent.
SELECT order_item_id, 'order_id' AS column_name, order_id AS missing_id FROM src_order_items i
WHERE order_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_orders o WHERE o.order_id = i.order_id)
UNION ALL
SELECT order_item_id, 'product_id', product_id FROM src_order_items i
WHERE product_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM src_products p WHERE p.product_id = i.product_id)
