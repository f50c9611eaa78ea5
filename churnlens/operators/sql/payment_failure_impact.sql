WITH payments AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_date AS d, amount, status, failure_reason
  FROM account_transactions WHERE transaction_type = 'Payment'),
churned AS (SELECT DISTINCT customer_id, churn_date FROM churn_labels WHERE is_churned),
failures AS (
  SELECT f.*, EXISTS (SELECT 1 FROM payments p WHERE p.customer_id = f.customer_id AND p.status = 'Completed' AND p.d BETWEEN f.d AND f.d + 30) AS recovered,
         EXISTS (SELECT 1 FROM churned c WHERE c.customer_id = f.customer_id AND c.churn_date BETWEEN f.d AND f.d + 30) AS churned
  FROM payments f WHERE status = 'Failed')
SELECT failure_reason, count(*) AS failed_payments, count(*) FILTER (recovered) AS recovered_payments,
       coalesce(sum(amount), 0) AS failed_amount, coalesce(sum(amount) FILTER (NOT recovered), 0) AS lost_amount,
       count(DISTINCT customer_id) AS customers, count(DISTINCT customer_id) FILTER (churned) AS churned_customers,
       count(DISTINCT customer_id) FILTER (churned) / nullif((SELECT count(DISTINCT customer_id) FROM churned), 0) AS churn_share
FROM failures GROUP BY ALL
