-- Every live item stamped with the load time 2026-01-02 00:00:00.
SELECT *, TIMESTAMP '2026-01-02 00:00:00' AS extract_timestamp FROM src_order_items
