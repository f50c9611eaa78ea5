WITH people AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
last AS (
  SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, request_id DESC) = 1),
rows AS (
  SELECT coalesce(monthly_charges, 0) AS charge, churn_probability AS p, province, subscription_type,
         CASE WHEN p > 0.7 THEN 'high' WHEN p > 0.3 THEN 'medium' WHEN p IS NOT NULL THEN 'low' ELSE 'unscored' END AS risk_level
  FROM people LEFT JOIN last USING (customer_id)),
views AS (
  SELECT 'all' AS dimension, 'all' AS value, charge, p FROM rows
  UNION ALL SELECT 'province', province, charge, p FROM rows
  UNION ALL SELECT 'subscription_type', subscription_type, charge, p FROM rows
  UNION ALL SELECT 'risk_level', risk_level, charge, p FROM rows)
SELECT dimension, value, count(*) AS customers, sum(charge) AS monthly_revenue,
       coalesce(sum(p * charge::DOUBLE), 0) AS expected_loss,
       CASE WHEN sum(charge) <> 0 THEN coalesce(sum(p * charge::DOUBLE), 0) / sum(charge)::DOUBLE END AS loss_share
FROM views GROUP BY ALL
