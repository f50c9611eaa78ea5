-- Windowed p95 of prediction latency above two seconds, held two minutes.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:05:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
p AS (SELECT * FROM r WHERE endpoint IN ('/predict/{customer_id}', '/batch_predict')),
c AS (SELECT tk.t, quantile_cont(p.duration_ms, 0.95) AS p95 FROM tk LEFT JOIN p
      ON p.logged_at > tk.t - INTERVAL 5 MINUTE AND p.logged_at <= tk.t GROUP BY tk.t),
h AS (SELECT t, p95, coalesce(p95 > 2000, false) AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (ORDER BY t ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)) = 3 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY firing ORDER BY t) AS grp
  FROM fl)
SELECT min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks, max(p95) FILTER (WHERE firing)::DOUBLE AS peak_p95_ms
FROM isl WHERE firing GROUP BY grp
