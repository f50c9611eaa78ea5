-- Logged predictions per model version.
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT model_version, count(*)::BIGINT AS predictions, count(DISTINCT customer_id)::BIGINT AS customers,
       count(*) FILTER (WHERE churn_probability > 0.7)::BIGINT AS high_risk,
       avg(churn_probability)::DOUBLE AS avg_probability
FROM p GROUP BY model_version
