-- Recomputed churn reason, type, win-back and snapshot values per labeled customer.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
tf AS (SELECT customer_id, count(*) FILTER (WHERE status = 'Failed') AS failed,
              max(transaction_date) AS last_date FROM t GROUP BY customer_id),
sf AS (SELECT customer_id, count(*) FILTER (WHERE issue_category = 'Cancellation') AS cancel,
              count(*) FILTER (WHERE issue_category = 'Billing') AS billing FROM s GROUP BY customer_id),
j AS (
  SELECT l.customer_id, l.is_churned,
         CASE WHEN l.is_churned THEN
           CASE WHEN coalesce(cancel, 0) > 0 THEN 'Service Quality'
                WHEN coalesce(billing, 0) > 0 THEN 'Price'
                WHEN coalesce(failed, 0) > 2 THEN 'Payment Issues' END END AS churn_reason,
         tf.last_date, c.total_charges, c.account_creation_date
  FROM l LEFT JOIN c USING (customer_id) LEFT JOIN tf USING (customer_id) LEFT JOIN sf USING (customer_id))
SELECT customer_id, is_churned, churn_reason,
       CASE WHEN is_churned THEN CASE WHEN churn_reason = 'Payment Issues' THEN 'Involuntary' ELSE 'Voluntary' END END AS churn_type,
       coalesce(is_churned AND churn_reason IS DISTINCT FROM 'Payment Issues', false) AS win_back_eligible,
       last_date AS last_transaction_date,
       datediff('day', last_date, DATE '2024-01-01')::INTEGER AS days_since_last_transaction,
       total_charges AS total_customer_value,
       (datediff('day', account_creation_date, DATE '2024-01-01') / 30.0)::DOUBLE AS customer_lifetime_months,
       DATE '2023-12-02' AS prediction_date
FROM j
