-- Lifecycle features per customer (latest row).
WITH c AS (
  SELECT * FROM customers
  QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
d AS (SELECT *, datediff('day', account_creation_date, DATE '2024-01-01') AS days FROM c)
SELECT customer_id,
       days::INTEGER AS days_as_customer,
       (days / 30.0)::DOUBLE AS months_as_customer,
       datediff('day', last_login_date, DATE '2024-01-01')::INTEGER AS days_since_last_login,
       CASE WHEN days <> 0 THEN total_charges::DOUBLE / (days / 30.0) END AS avg_monthly_spend,
       CASE WHEN monthly_charges <> 0 THEN total_charges::DOUBLE / monthly_charges::DOUBLE END AS months_of_charges_paid,
       CASE WHEN last_login_date IS NULL THEN 1 ELSE 0 END AS never_logged_in,
       CASE WHEN last_login_date < DATE '2023-12-02' THEN 1 ELSE 0 END AS inactive_last_30_days,
       CASE WHEN last_login_date < DATE '2023-11-02' THEN 1 ELSE 0 END AS inactive_last_60_days,
       CASE WHEN referral_code IS NOT NULL THEN 1 ELSE 0 END AS came_from_referral,
       CASE WHEN paperless_billing THEN 1 ELSE 0 END AS uses_paperless_billing,
       CASE WHEN auto_pay THEN 1 ELSE 0 END AS uses_auto_pay,
       (2024 - year(date_of_birth))::INTEGER AS age,
       CASE WHEN subscription_type = 'Basic' THEN 1 ELSE 0 END AS is_basic_subscriber,
       CASE WHEN subscription_type = 'Premium' THEN 1 ELSE 0 END AS is_premium_subscriber,
       CASE WHEN subscription_type = 'Enterprise' THEN 1 ELSE 0 END AS is_enterprise_subscriber
FROM d
