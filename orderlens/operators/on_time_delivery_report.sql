-- Per delivery month: orders completed by their delivery date, late, or not at all.
WITH cur AS (
  SELECT order_id, delivery_date,
         min(updated_at) FILTER (WHERE status = 'COMPLETED') OVER (PARTITION BY order_id) AS completed_at,
         row_number() OVER (
           PARTITION BY order_id
           ORDER BY updated_at DESC NULLS FIRST, extract_timestamp DESC NULLS LAST,
                    status DESC NULLS LAST, delivery_date DESC NULLS LAST, customer_id DESC NULLS LAST) AS rn
  FROM staged_orders),
late AS (
  SELECT CAST(date_trunc('month', delivery_date) AS DATE) AS month,
         date_diff('day', delivery_date, CAST(completed_at AS DATE)) AS days_late
  FROM cur WHERE rn = 1 AND delivery_date IS NOT NULL)
SELECT month, count(*) AS due, count(*) FILTER (WHERE days_late <= 0) AS on_time,
       count(*) FILTER (WHERE days_late > 0) AS late,
       count(*) FILTER (WHERE days_late IS NULL) AS not_completed,
       count(*) FILTER (WHERE days_late <= 0) / count(*) AS on_time_share,
       avg(days_late) FILTER (WHERE days_late > 0) AS mean_days_late
FROM late GROUP BY month
