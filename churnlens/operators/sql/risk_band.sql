-- Band and recommended action of each logged prediction.
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id, churn_probability,
       CASE WHEN churn_probability > 0.7 THEN 'High' WHEN churn_probability > 0.3 THEN 'Medium' ELSE 'Low' END AS risk_band,
       CASE WHEN churn_probability > 0.5 THEN 'intervene' WHEN churn_probability > 0.3 THEN 'engage' ELSE 'stable' END AS action
FROM p
