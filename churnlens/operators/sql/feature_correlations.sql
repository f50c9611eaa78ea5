-- Pearson r of six churn drivers with the label, strongest first.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
ta AS (SELECT customer_id, count(*) FILTER (WHERE status = 'Failed') AS failed, max(transaction_date) AS last_date
       FROM t GROUP BY customer_id),
sa AS (SELECT customer_id, avg(satisfaction_score) AS sat,
              count(*) FILTER (WHERE issue_category = 'Cancellation') AS cancel,
              count(*) FILTER (WHERE issue_category = 'Billing') AS billing
       FROM s GROUP BY customer_id),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
f AS (
  SELECT coalesce(failed, 0)::DOUBLE AS failed_transactions,
         coalesce(sat, 0)::DOUBLE AS avg_satisfaction_score,
         coalesce(datediff('day', last_date, DATE '2024-01-01'), 999)::DOUBLE AS days_since_last_transaction,
         coalesce(cancel, 0)::DOUBLE AS cancellation_tickets,
         coalesce(billing, 0)::DOUBLE AS billing_tickets,
         (datediff('day', account_creation_date, DATE '2024-01-01') / 30.0)::DOUBLE AS months_as_customer,
         CASE WHEN l.is_churned THEN 1.0 ELSE 0.0 END AS y
  FROM c LEFT JOIN ta USING (customer_id) LEFT JOIN sa USING (customer_id) LEFT JOIN l USING (customer_id)),
r AS (
  SELECT 'failed_transactions' AS feature, CASE WHEN stddev_samp(failed_transactions) > 0 AND stddev_samp(y) > 0 THEN corr(failed_transactions, y) END AS correlation FROM f
  UNION ALL SELECT 'avg_satisfaction_score', CASE WHEN stddev_samp(avg_satisfaction_score) > 0 AND stddev_samp(y) > 0 THEN corr(avg_satisfaction_score, y) END FROM f
  UNION ALL SELECT 'days_since_last_transaction', CASE WHEN stddev_samp(days_since_last_transaction) > 0 AND stddev_samp(y) > 0 THEN corr(days_since_last_transaction, y) END FROM f
  UNION ALL SELECT 'cancellation_tickets', CASE WHEN stddev_samp(cancellation_tickets) > 0 AND stddev_samp(y) > 0 THEN corr(cancellation_tickets, y) END FROM f
  UNION ALL SELECT 'billing_tickets', CASE WHEN stddev_samp(billing_tickets) > 0 AND stddev_samp(y) > 0 THEN corr(billing_tickets, y) END FROM f
  UNION ALL SELECT 'months_as_customer', CASE WHEN stddev_samp(months_as_customer) > 0 AND stddev_samp(y) > 0 THEN corr(months_as_customer, y) END FROM f)
SELECT feature, correlation,
       row_number() OVER (ORDER BY abs(correlation) DESC NULLS LAST, feature)::INTEGER AS rank
FROM r
