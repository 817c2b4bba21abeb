-- One change event per seq: the copy received first.
WITH events AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY seq ORDER BY received_at, op NULLS FIRST, order_id NULLS FIRST,
                                 commit_ts NULLS FIRST, before NULLS FIRST, after NULLS FIRST) AS rn
    FROM order_change_feed) copies WHERE rn = 1)
SELECT * FROM events
