-- Live orders changed or created after the staged orders' cursor.
SELECT * FROM src_orders WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders) OR created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders)
