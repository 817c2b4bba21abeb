-- Live items changed or created after the staged items' cursor.
SELECT * FROM src_order_items WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_order_items) OR created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_order_items)
