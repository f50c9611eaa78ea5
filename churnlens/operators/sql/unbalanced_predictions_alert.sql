-- Predicted-churn share over the last hour above 0.8 or below 0.1, held five minutes.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 01:00:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
c AS (SELECT tk.t, count(p.logged_at) AS n, count(p.logged_at) FILTER (WHERE p.will_churn) AS k FROM tk LEFT JOIN p
      ON p.logged_at > tk.t - INTERVAL 1 HOUR AND p.logged_at <= tk.t GROUP BY tk.t),
h AS (SELECT t, n > 0 AND (k / n > 0.8 OR k / n < 0.1) AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) = 6 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (ORDER BY t) - row_number() OVER (PARTITION BY firing ORDER BY t) AS grp
  FROM fl)
SELECT min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks
FROM isl WHERE firing GROUP BY grp
