-- Failed fields of each distinct request under the short batch rules.
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
c AS (SELECT customer_id, count(*) AS n FROM r WHERE customer_id IS NOT NULL GROUP BY customer_id),
j AS (SELECT r.*, c.n FROM r LEFT JOIN c USING (customer_id)),
e AS (SELECT request_id, customer_id, list_sort(list_distinct(list_filter([
    CASE WHEN monthly_charges IS NULL OR monthly_charges < 0 OR monthly_charges > 10000 THEN 'monthly_charges' END,
    CASE WHEN total_charges IS NULL OR total_charges < 0 OR total_charges > 1000000 THEN 'total_charges' END,
    CASE WHEN contract_length IS NULL OR contract_length < 1 OR contract_length > 60 THEN 'contract_length' END,
    CASE WHEN account_age_days IS NULL OR account_age_days < 0 OR account_age_days > 3650 THEN 'account_age_days' END,
    CASE WHEN province NOT IN ('ON','QC','BC','AB','MB','SK','NS','NB','NL','PE','NT','YT','NU') THEN 'province' END,
    CASE WHEN payment_method NOT IN ('Credit Card','Debit Card','Bank Transfer','Cash','Cheque') THEN 'payment_method' END,
    CASE WHEN subscription_type NOT IN ('Basic','Standard','Premium','Enterprise') THEN 'subscription_type' END,
    CASE WHEN paperless_billing NOT IN (0, 1) THEN 'paperless_billing' END,
    CASE WHEN auto_pay NOT IN (0, 1) THEN 'auto_pay' END,
    CASE WHEN total_tickets < 0 OR total_tickets > 100 THEN 'total_tickets' END,
    CASE WHEN avg_satisfaction < 1 OR avg_satisfaction > 5 THEN 'avg_satisfaction' END,
    CASE WHEN failed_transactions < 0 OR failed_transactions > 50 THEN 'failed_transactions' END,
    CASE WHEN days_since_last_login < 0 OR days_since_last_login > 365 THEN 'days_since_last_login' END,
    CASE WHEN total_charges < monthly_charges THEN 'total_charges_below_monthly' END,
    CASE WHEN n > 1 THEN 'customer_id_repeated' END], lambda x: x IS NOT NULL))) AS errors FROM j)
SELECT request_id, customer_id, len(errors) = 0 AS valid, errors FROM e
