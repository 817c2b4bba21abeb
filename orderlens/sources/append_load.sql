-- The staged order log after appending the delta stamped 2026-01-02 00:00:00.
SELECT * FROM staged_orders
UNION ALL
SELECT *, TIMESTAMP '2026-01-02 00:00:00' FROM src_orders WHERE updated_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders) OR created_at > (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders)
