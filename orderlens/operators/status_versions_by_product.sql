-- Pairs of staged item versions and staged PENDING order versions per product.
SELECT i.product_id, count(*) AS pending_count
FROM staged_order_items i JOIN staged_orders o ON o.order_id = i.order_id
WHERE o.status = 'PENDING'
GROUP BY i.product_id
