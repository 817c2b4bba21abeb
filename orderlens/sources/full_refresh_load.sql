-- The staged customer snapshot after a full refresh at 2026-01-02 00:00:00.
SELECT *, TIMESTAMP '2026-01-02 00:00:00' AS extract_timestamp FROM src_customers
