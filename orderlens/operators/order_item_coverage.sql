-- Every live order beside the order id seen on its items.
SELECT o.order_id, CASE WHEN EXISTS (SELECT 1 FROM src_order_items i WHERE i.order_id = o.order_id)
                        THEN o.order_id END AS item_order_id
FROM src_orders o
