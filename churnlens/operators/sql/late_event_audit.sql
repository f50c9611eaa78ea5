-- Lateness of each log's rows against the newest event time seen before them.
WITH a AS (
  SELECT 'prediction_log' AS log_name, ingested_at, logged_at FROM prediction_log
  UNION ALL SELECT 'feedback_log', ingested_at, logged_at FROM feedback_log
  UNION ALL SELECT 'request_log', ingested_at, logged_at FROM request_log),
l AS (
  SELECT log_name,
         greatest(coalesce(epoch_us(max(logged_at) OVER (PARTITION BY log_name ORDER BY ingested_at, logged_at
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) - epoch_us(logged_at), 0), 0) / 1e6 AS lag
  FROM a)
SELECT log_name, count(*)::BIGINT AS rows, count(*) FILTER (WHERE lag > 600)::BIGINT AS late_rows,
       max(lag)::DOUBLE AS max_lag_seconds
FROM l GROUP BY log_name
