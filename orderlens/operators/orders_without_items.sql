-- Live orders that no live item refers to.
SELECT order_id, customer_id, delivery_date, status FROM src_orders o
WHERE NOT EXISTS (SELECT 1 FROM src_order_items i WHERE i.order_id = o.order_id)
