WITH people AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
tenures AS (
  SELECT subscription_type, is_churned,
         greatest(0, floor(((CASE WHEN is_churned THEN churn_date ELSE DATE '2024-01-01' END) - account_creation_date) / 30))::INT AS m
  FROM people JOIN (SELECT DISTINCT customer_id, is_churned, churn_date FROM churn_labels) USING (customer_id)
  WHERE NOT is_churned OR churn_date IS NOT NULL),
months AS (
  SELECT subscription_type, unnest(range(0, max(m) + 1))::INT AS tenure_month FROM tenures GROUP BY subscription_type),
counts AS (
  SELECT g.subscription_type, tenure_month, count(*) FILTER (m >= tenure_month) AS at_risk,
         count(*) FILTER (m = tenure_month AND is_churned) AS churned
  FROM months g JOIN tenures t USING (subscription_type) GROUP BY ALL)
SELECT *, product(1 - churned / at_risk) OVER (PARTITION BY subscription_type ORDER BY tenure_month) AS survival FROM counts
