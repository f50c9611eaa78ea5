WITH served AS (SELECT DISTINCT * FROM prediction_log),
outcomes AS (SELECT DISTINCT * FROM feedback_log),
judged AS (
  SELECT o.actual_churn AS actual, p.model_version, p.churn_probability AS score, p.will_churn AS said
  FROM (SELECT *, row_number() OVER () AS n FROM outcomes WHERE actual_churn IS NOT NULL) o
  JOIN served p ON p.customer_id = o.customer_id AND p.logged_at <= o.logged_at
  QUALIFY row_number() OVER (PARTITION BY o.n ORDER BY p.logged_at DESC, p.request_id DESC) = 1),
counts AS (
  SELECT model_version, count(*) AS outcomes, avg((said = actual)::INT) AS accuracy,
         count(*) FILTER (said AND actual) AS tp, count(*) FILTER (said AND NOT actual) AS fp,
         count(*) FILTER (NOT said AND actual) AS fn, avg(score) AS mean_probability, avg(actual::INT) AS churn_share
  FROM judged GROUP BY ALL),
auc AS (
  SELECT a.model_version, avg(CASE WHEN a.score > b.score THEN 1.0 WHEN a.score = b.score THEN 0.5 ELSE 0 END) AS auc
  FROM judged a JOIN judged b ON a.model_version = b.model_version AND a.actual AND NOT b.actual GROUP BY ALL)
SELECT v.model_version, v.predictions, coalesce(outcomes, 0) AS outcomes, accuracy,
       CASE WHEN outcomes IS NULL THEN NULL WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS precision,
       CASE WHEN outcomes IS NULL THEN NULL WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS recall,
       CASE WHEN outcomes IS NULL THEN NULL WHEN tp + fp + fn > 0 THEN 2 * tp / (2 * tp + fp + fn) ELSE 0 END AS f1,
       auc, mean_probability, churn_share
FROM (SELECT model_version, count(*) AS predictions FROM served GROUP BY ALL) v
LEFT JOIN counts USING (model_version) LEFT JOIN auc USING (model_version)
