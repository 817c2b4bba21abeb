-- Order date plus ten days beside the stored delivery date.
SELECT order_id, order_date, CAST(order_date + INTERVAL 10 DAY AS DATE) AS derived_delivery_date,
       delivery_date AS stored_delivery_date FROM src_orders
