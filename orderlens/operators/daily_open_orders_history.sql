-- Open and pending orders at the end of each day of 2025, brute force over days.
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2025-01-01', DATE '2026-01-01', INTERVAL 1 DAY) r(d)),
ranked AS (
  SELECT d.day, o.status, row_number() OVER (
    PARTITION BY d.day, o.order_id
    ORDER BY o.updated_at DESC, o.extract_timestamp DESC NULLS LAST, o.status DESC NULLS LAST,
             o.delivery_date DESC NULLS LAST, o.customer_id DESC NULLS LAST) AS rn
  FROM days d JOIN staged_orders o
    ON o.updated_at IS NOT NULL AND o.updated_at < d.day + INTERVAL 1 DAY)
SELECT d.day,
       coalesce(count(*) FILTER (WHERE r.status <> 'COMPLETED'), 0) AS open_orders,
       coalesce(count(*) FILTER (WHERE r.status = 'PENDING'), 0) AS pending_orders
FROM days d LEFT JOIN ranked r ON r.day = d.day AND r.rn = 1
GROUP BY d.day
