-- Orders changed after the cursor minus five minutes, minus versions already staged.
WITH c AS (SELECT (SELECT coalesce(max(updated_at), TIMESTAMP '1970-01-01 00:00:00') FROM staged_orders) - INTERVAL 5 MINUTE AS l)
SELECT s.* FROM src_orders s, c
WHERE (s.updated_at > c.l OR s.created_at > c.l)
  AND NOT EXISTS (SELECT 1 FROM staged_orders g
                  WHERE g.order_id = s.order_id AND g.updated_at IS NOT DISTINCT FROM s.updated_at)
