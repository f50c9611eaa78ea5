-- Latest customer row with tenure, login recency and label.
WITH c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT DISTINCT customer_id, is_churned, churn_reason FROM churn_labels)
SELECT c.customer_id, first_name, last_name, province, subscription_type, monthly_charges,
       account_creation_date,
       datediff('day', account_creation_date, DATE '2024-01-01')::INTEGER AS days_as_customer,
       last_login_date,
       datediff('day', last_login_date, DATE '2024-01-01')::INTEGER AS days_since_last_login,
       l.is_churned, l.churn_reason
FROM c LEFT JOIN l USING (customer_id)
