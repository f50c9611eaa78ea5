-- Exact mean and interpolated quantiles of duration per five-minute window.
WITH r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT time_bucket(INTERVAL 5 MINUTE, logged_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS window_start,
       count(*)::BIGINT AS requests, avg(duration_ms)::DOUBLE AS mean_ms,
       quantile_cont(duration_ms, 0.5)::DOUBLE AS p50_ms,
       quantile_cont(duration_ms, 0.95)::DOUBLE AS p95_ms,
       quantile_cont(duration_ms, 0.99)::DOUBLE AS p99_ms
FROM r GROUP BY 1
