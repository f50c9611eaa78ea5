-- Ticks with no feedback in the trailing day, held an hour.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-02 00:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
c AS (SELECT tk.t, count(f.logged_at) AS n FROM tk LEFT JOIN feedback_log f
      ON f.logged_at > tk.t - INTERVAL 24 HOUR AND f.logged_at <= tk.t GROUP BY tk.t),
h AS (SELECT t, n = 0 AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (ORDER BY t ROWS BETWEEN 60 PRECEDING AND CURRENT ROW)) = 61 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY firing ORDER BY t) AS grp
  FROM fl)
SELECT min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks
FROM isl WHERE firing GROUP BY grp
