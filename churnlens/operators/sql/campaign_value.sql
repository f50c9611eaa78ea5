WITH last AS (
  SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, request_id DESC) = 1),
rows AS (
  SELECT churn_probability AS p, is_churned AS churned
  FROM last JOIN (SELECT DISTINCT customer_id, is_churned FROM churn_labels) USING (customer_id)),
counts AS (
  SELECT t.i / 10 AS threshold, count(*) FILTER (p > t.i / 10) AS contacted,
         count(*) FILTER (p > t.i / 10 AND churned) AS churners_contacted,
         count(*) FILTER (churned AND NOT p > t.i / 10) AS churners_missed
  FROM range(1, 10) t(i) LEFT JOIN rows ON true GROUP BY ALL)
SELECT *, 50.0::DOUBLE * contacted AS cost, 720.0::DOUBLE * churners_contacted AS saved_value,
       720.0::DOUBLE * churners_contacted - 50.0::DOUBLE * contacted AS net_value,
       row_number() OVER (ORDER BY 720 * churners_contacted - 50 * contacted DESC, threshold DESC) = 1 AS is_best
FROM counts
