-- Versions per load hour, how many arrived over 300 seconds late, and the largest lag.
WITH v AS (
  SELECT date_trunc('hour', extract_timestamp) AS window_start,
         epoch_us(extract_timestamp - updated_at) / 1000000.0 AS lag
  FROM staged_orders)
SELECT window_start, count(*) AS versions, count(*) FILTER (WHERE lag > 300) AS late_versions,
       max(lag) AS max_lag_seconds
FROM v GROUP BY window_start
