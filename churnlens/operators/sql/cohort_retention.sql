-- Signup-month cohorts by whole months since signup over completed transactions.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
co AS (SELECT customer_id, date_trunc('month', account_creation_date)::DATE AS cohort_month FROM c),
sz AS (SELECT cohort_month, count(*) AS cohort_size FROM co GROUP BY 1),
act AS (
  SELECT co.cohort_month,
         ((year(t.transaction_date) - year(co.cohort_month)) * 12
          + month(t.transaction_date) - month(co.cohort_month))::INTEGER AS period_months,
         t.customer_id
  FROM t JOIN co USING (customer_id) WHERE t.status = 'Completed')
SELECT a.cohort_month, a.period_months, sz.cohort_size::BIGINT AS cohort_size,
       count(DISTINCT a.customer_id)::BIGINT AS active_customers,
       (count(DISTINCT a.customer_id) / sz.cohort_size)::DOUBLE AS retention_rate
FROM act a JOIN sz USING (cohort_month)
WHERE a.period_months >= 0
GROUP BY a.cohort_month, a.period_months, sz.cohort_size
