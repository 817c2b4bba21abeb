-- Versions per staged log and load day, how many loaded over 300 s late, and the largest lag.
SELECT 'orders' AS table_name, CAST(extract_timestamp AS DATE) AS load_day, count(*) AS versions,
       count(*) FILTER (WHERE epoch_us(extract_timestamp - updated_at) / 1000000.0 > 300) AS late_versions,
       max(epoch_us(extract_timestamp - updated_at) / 1000000.0) AS max_lag_seconds
FROM staged_orders GROUP BY 2
UNION ALL
SELECT 'order_items', CAST(extract_timestamp AS DATE), count(*),
       count(*) FILTER (WHERE epoch_us(extract_timestamp - updated_at) / 1000000.0 > 300),
       max(epoch_us(extract_timestamp - updated_at) / 1000000.0)
FROM staged_order_items GROUP BY 2
