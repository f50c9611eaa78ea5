-- More than ten wrong predictions reported within an hour, held a minute.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 01:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
f AS (SELECT DISTINCT * FROM feedback_log),
w AS (SELECT logged_at FROM f WHERE predicted_churn <> actual_churn),
c AS (SELECT tk.t, count(w.logged_at) AS n FROM tk LEFT JOIN w
      ON w.logged_at > tk.t - INTERVAL 1 HOUR AND w.logged_at <= tk.t GROUP BY tk.t),
h AS (SELECT t, n, n > 10 AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (ORDER BY t ROWS BETWEEN 1 PRECEDING AND CURRENT ROW)) = 2 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY firing ORDER BY t) AS grp
  FROM fl)
SELECT min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks, max(n) FILTER (WHERE firing)::BIGINT AS peak
FROM isl WHERE firing GROUP BY grp
