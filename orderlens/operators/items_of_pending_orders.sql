-- Every staged item version whose order is PENDING in the live order table.
SELECT i.* FROM staged_order_items i
WHERE i.order_id IN (SELECT order_id FROM src_orders WHERE status = 'PENDING')
