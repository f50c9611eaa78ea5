-- Prediction series below 0.1 per second over five minutes, held five minutes.
WITH tk AS (SELECT unnest(generate_series(TIMESTAMPTZ '2024-01-01 00:05:00+00', TIMESTAMPTZ '2024-04-01 00:00:00+00', INTERVAL 1 MINUTE)) AS t),
p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
s AS (SELECT model_version, will_churn,
             to_timestamp(ceil(epoch(min(logged_at)) / 60) * 60) AS born FROM p GROUP BY 1, 2),
sp AS (SELECT s.model_version, s.will_churn, tk.t FROM s JOIN tk ON tk.t >= s.born),
c AS (SELECT sp.model_version, sp.will_churn, sp.t, count(p.logged_at) AS n FROM sp LEFT JOIN p
      ON p.model_version = sp.model_version AND p.will_churn = sp.will_churn
     AND p.logged_at > sp.t - INTERVAL 5 MINUTE AND p.logged_at <= sp.t GROUP BY 1, 2, 3),
h AS (SELECT model_version, will_churn, t, n / 300.0 < 0.1 AS holds FROM c),
fl AS (
  SELECT *, (count(*) FILTER (WHERE holds) OVER (PARTITION BY model_version, will_churn ORDER BY t ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)) = 6 AS firing
  FROM h),
isl AS (
  SELECT *, row_number() OVER (PARTITION BY model_version, will_churn ORDER BY t) - row_number() OVER (PARTITION BY model_version, will_churn, firing ORDER BY t) AS grp
  FROM fl)
SELECT model_version, will_churn, min(t) AS started_at, max(t) AS ended_at, count(*)::BIGINT AS ticks
FROM isl WHERE firing GROUP BY model_version, will_churn, grp
