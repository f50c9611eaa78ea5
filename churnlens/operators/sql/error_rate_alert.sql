-- Non-2xx responses above 0.1 per second over five minutes, held a minute.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:05:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
e AS (SELECT * FROM r WHERE status_code IS NOT NULL AND (status_code < 200 OR status_code > 299)),
g AS (SELECT DISTINCT endpoint, http_method, status_code FROM e),
sp AS (SELECT g.*, tk.t FROM g, tk),
c AS (SELECT sp.endpoint, sp.http_method, sp.status_code, sp.t, count(e.logged_at) AS n FROM sp LEFT JOIN e
      ON e.endpoint = sp.endpoint AND e.http_method = sp.http_method AND e.status_code = sp.status_code
     AND e.logged_at > sp.t - INTERVAL 5 MINUTE AND e.logged_at <= sp.t GROUP BY 1, 2, 3, 4),
h AS (SELECT endpoint, http_method, status_code, t, n / 300.0 AS rate, n / 300.0 > 0.1 AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (PARTITION BY endpoint, http_method, status_code ORDER BY t ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)) = 2 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY endpoint, http_method, status_code ORDER BY t) - row_number() OVER (PARTITION BY endpoint, http_method, status_code, firing ORDER BY t) AS grp
  FROM fl)
SELECT endpoint, http_method, status_code, min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks, max(rate) FILTER (WHERE firing)::DOUBLE AS peak_rate
FROM isl WHERE firing GROUP BY endpoint, http_method, status_code, grp
