-- Extract cursor of each staged log: largest non-NULL updated_at, or the epoch.
SELECT 'orders' AS table_name, (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders) AS watermark
UNION ALL
SELECT 'order_items', (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_order_items)
