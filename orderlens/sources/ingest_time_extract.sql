-- Orders changed after the last load time minus five minutes (now = 2026-01-02).
WITH c AS (SELECT coalesce(max(extract_timestamp), TIMESTAMP '2026-01-02 00:00:00' - INTERVAL 1 HOUR) - INTERVAL 5 MINUTE AS l
           FROM staged_orders)
SELECT s.* FROM src_orders s, c WHERE s.updated_at > c.l OR s.created_at > c.l
