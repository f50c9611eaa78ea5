WITH people AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
labels AS (SELECT DISTINCT customer_id, is_churned, churn_date FROM churn_labels),
paid AS (
  SELECT DISTINCT transaction_id, customer_id, transaction_date, amount, status, created_at FROM account_transactions),
asked AS (
  SELECT * FROM support_tickets QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST) = 1),
grid AS (
  SELECT s::DATE AS s, p.customer_id, p.account_creation_date, l.customer_id IS NOT NULL AS labeled, is_churned, churn_date
  FROM range(TIMESTAMP '2022-02-01', TIMESTAMP '2023-12-02', INTERVAL 1 MONTH) m(s), people p LEFT JOIN labels l USING (customer_id)
  WHERE account_creation_date < s AND (churn_date IS NULL OR churn_date >= s)),
money AS (
  SELECT g.s, g.customer_id, count(*) AS n, sum(amount) AS amount, count(*) FILTER (status = 'Failed') AS failed,
         count(*) FILTER (transaction_date >= g.s - 30) AS recent, max(transaction_date) AS last
  FROM grid g JOIN paid t ON t.customer_id = g.customer_id AND transaction_date < g.s AND (created_at IS NULL OR created_at < g.s)
  GROUP BY ALL),
help AS (
  SELECT g.s, g.customer_id, count(*) AS n, count(*) FILTER (issue_category = 'Cancellation') AS cancel
  FROM grid g JOIN asked t ON t.customer_id = g.customer_id AND created_date < g.s GROUP BY ALL)
SELECT g.s AS snapshot_date, g.customer_id, g.s - account_creation_date AS account_age_days,
       coalesce(m.n, 0) AS total_transactions, coalesce(m.amount, 0) AS total_amount, coalesce(m.failed, 0) AS failed_transactions,
       coalesce(m.recent, 0) AS transactions_last_30_days, g.s - m.last AS days_since_last_transaction,
       coalesce(h.n, 0) AS total_tickets, coalesce(h.cancel, 0) AS cancellation_tickets,
       CASE WHEN NOT is_churned THEN false ELSE churn_date >= g.s AND churn_date < g.s + 30 END AS churns_next_30_days
FROM grid g LEFT JOIN money m USING (s, customer_id) LEFT JOIN help h USING (s, customer_id)
