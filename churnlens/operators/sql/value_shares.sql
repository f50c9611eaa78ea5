-- Top ten values with count and share for seven categorical columns.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT * FROM churn_labels QUALIFY row_number() OVER (PARTITION BY customer_id) = 1),
v AS (
  SELECT 'account_transactions.payment_method' AS column_name, payment_method AS value FROM t
  UNION ALL SELECT 'account_transactions.status', status FROM t
  UNION ALL SELECT 'support_tickets.issue_category', issue_category FROM s
  UNION ALL SELECT 'support_tickets.priority', priority FROM s
  UNION ALL SELECT 'customers.province', province FROM c
  UNION ALL SELECT 'customers.subscription_type', subscription_type FROM c
  UNION ALL SELECT 'churn_labels.is_churned', CASE WHEN is_churned THEN 'true' WHEN NOT is_churned THEN 'false' END FROM l),
n AS (SELECT column_name, value, count(*) AS cnt FROM v WHERE value IS NOT NULL GROUP BY 1, 2),
r AS (SELECT column_name, value, cnt::BIGINT AS count,
             (cnt / sum(cnt) OVER (PARTITION BY column_name))::DOUBLE AS share,
             row_number() OVER (PARTITION BY column_name ORDER BY cnt DESC, value)::INTEGER AS rank
      FROM n)
SELECT * FROM r WHERE rank <= 10
