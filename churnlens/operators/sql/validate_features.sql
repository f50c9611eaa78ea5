-- Failed fields of each distinct request under the full feature rules.
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
e AS (SELECT request_id, customer_id, list_sort(list_distinct(list_filter([
    CASE WHEN customer_id IS NULL THEN 'customer_id' END,
    CASE WHEN monthly_charges IS NULL OR monthly_charges < 0 THEN 'monthly_charges' END,
    CASE WHEN total_charges IS NULL OR total_charges < 0 THEN 'total_charges' END,
    CASE WHEN total_amount IS NULL OR total_amount < 0 THEN 'total_amount' END,
    CASE WHEN avg_amount IS NULL OR avg_amount < 0 THEN 'avg_amount' END,
    CASE WHEN std_amount IS NULL OR std_amount < 0 THEN 'std_amount' END,
    CASE WHEN failure_rate IS NULL OR failure_rate < 0 THEN 'failure_rate' END,
    CASE WHEN avg_satisfaction IS NULL OR avg_satisfaction < 0 THEN 'avg_satisfaction' END,
    CASE WHEN min_satisfaction IS NULL OR min_satisfaction < 0 THEN 'min_satisfaction' END,
    CASE WHEN avg_resolution_time IS NULL OR avg_resolution_time < 0 THEN 'avg_resolution_time' END,
    CASE WHEN customer_value_score IS NULL OR customer_value_score < 0 THEN 'customer_value_score' END,
    CASE WHEN risk_score IS NULL OR risk_score < 0 THEN 'risk_score' END,
    CASE WHEN contract_length IS NULL OR contract_length < 0 THEN 'contract_length' END,
    CASE WHEN account_age_days IS NULL OR account_age_days < 0 THEN 'account_age_days' END,
    CASE WHEN days_since_last_login IS NULL OR days_since_last_login < 0 THEN 'days_since_last_login' END,
    CASE WHEN never_logged_in IS NULL OR never_logged_in < 0 THEN 'never_logged_in' END,
    CASE WHEN age IS NULL OR age < 0 THEN 'age' END,
    CASE WHEN total_transactions IS NULL OR total_transactions < 0 THEN 'total_transactions' END,
    CASE WHEN days_since_last_transaction IS NULL OR days_since_last_transaction < 0 THEN 'days_since_last_transaction' END,
    CASE WHEN failed_transactions IS NULL OR failed_transactions < 0 THEN 'failed_transactions' END,
    CASE WHEN total_tickets IS NULL OR total_tickets < 0 THEN 'total_tickets' END,
    CASE WHEN billing_tickets IS NULL OR billing_tickets < 0 THEN 'billing_tickets' END,
    CASE WHEN technical_tickets IS NULL OR technical_tickets < 0 THEN 'technical_tickets' END,
    CASE WHEN cancellation_tickets IS NULL OR cancellation_tickets < 0 THEN 'cancellation_tickets' END,
    CASE WHEN paperless_billing IS NULL OR paperless_billing < 0 THEN 'paperless_billing' END,
    CASE WHEN auto_pay IS NULL OR auto_pay < 0 THEN 'auto_pay' END,
    CASE WHEN contract_length < 1 OR contract_length > 60 THEN 'contract_length' END,
    CASE WHEN age < 18 OR age > 120 THEN 'age' END,
    CASE WHEN failure_rate < 0 OR failure_rate > 1 THEN 'failure_rate' END,
    CASE WHEN never_logged_in < 0 OR never_logged_in > 1 THEN 'never_logged_in' END,
    CASE WHEN paperless_billing < 0 OR paperless_billing > 1 THEN 'paperless_billing' END,
    CASE WHEN auto_pay < 0 OR auto_pay > 1 THEN 'auto_pay' END,
    CASE WHEN avg_satisfaction < 0 OR avg_satisfaction > 5 THEN 'avg_satisfaction' END,
    CASE WHEN min_satisfaction < 0 OR min_satisfaction > 5 THEN 'min_satisfaction' END,
    CASE WHEN subscription_type IS NULL OR subscription_type NOT IN ('Basic','Premium','Enterprise') THEN 'subscription_type' END,
    CASE WHEN province IS NULL OR province NOT IN ('ON','QC','BC','AB','MB','SK','NS','NB','NL','PE','NT','YT','NU') THEN 'province' END,
    CASE WHEN payment_method IS NULL THEN 'payment_method' END], lambda x: x IS NOT NULL))) AS errors FROM r)
SELECT request_id, customer_id, len(errors) = 0 AS valid, errors FROM e
