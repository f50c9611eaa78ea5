-- Churn rate per quartile of the visual value and risk scores.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
ta AS (SELECT customer_id, count(*) AS n, sum(amount) AS total, count(*) FILTER (WHERE status = 'Failed') AS failed,
              max(transaction_date) AS last_date FROM t GROUP BY customer_id),
sa AS (SELECT customer_id, count(*) AS tickets, avg(satisfaction_score) AS sat,
              count(*) FILTER (WHERE issue_category = 'Cancellation') AS cancel,
              count(*) FILTER (WHERE issue_category = 'Billing') AS billing FROM s GROUP BY customer_id),
b AS (
  SELECT c.customer_id, c.monthly_charges::DOUBLE AS monthly_charges,
         coalesce(ta.total, 0)::DOUBLE AS total_amount,
         coalesce(ta.failed / ta.n, 0)::DOUBLE AS failure_rate,
         coalesce(sa.tickets, 0)::DOUBLE AS total_tickets,
         coalesce(sa.sat, 0)::DOUBLE AS avg_satisfaction,
         coalesce(ta.n, 0)::DOUBLE AS n_tx,
         datediff('day', c.account_creation_date, DATE '2024-01-01')::DOUBLE AS age_days,
         coalesce(datediff('day', ta.last_date, DATE '2024-01-01'), 0)::DOUBLE AS recency,
         coalesce(sa.cancel, 0)::DOUBLE AS cancel, coalesce(sa.billing, 0)::DOUBLE AS billing,
         CASE WHEN l.is_churned THEN 1.0 WHEN NOT l.is_churned THEN 0.0 END AS is_churned
  FROM c LEFT JOIN ta USING (customer_id) LEFT JOIN sa USING (customer_id) LEFT JOIN l USING (customer_id)),
v AS (
  SELECT *, 0.4 * total_amount + 0.3 * n_tx + 0.2 * age_days
            + CASE WHEN recency > 0 THEN 0.1 * (365 - recency) ELSE 0 END AS customer_value_score,
            0.3 * failure_rate + 0.4 * cancel + 0.2 * billing
            + CASE WHEN avg_satisfaction > 0 THEN 0.1 * (5 - avg_satisfaction) ELSE 0 END AS risk_score
  FROM b),
e AS (SELECT 'customer_value_score' AS score, quantile_cont(customer_value_score, [0.25, 0.5, 0.75]) AS q FROM v
      UNION ALL SELECT 'risk_score', quantile_cont(risk_score, [0.25, 0.5, 0.75]) FROM v),
x AS (SELECT 'customer_value_score' AS score, customer_value_score AS val, is_churned FROM v
      UNION ALL SELECT 'risk_score', risk_score, is_churned FROM v),
bn AS (SELECT x.score, CASE WHEN val <= q[1] THEN 0 WHEN val <= q[2] THEN 1 WHEN val <= q[3] THEN 2 ELSE 3 END AS bin,
              is_churned FROM x JOIN e USING (score)),
grid AS (SELECT score, unnest([0, 1, 2, 3]) AS bin FROM e)
SELECT grid.score, ['Low', 'Medium', 'High', 'Very High'][grid.bin + 1] AS quartile,
       count(bn.score)::BIGINT AS customers, count(bn.is_churned)::BIGINT AS labeled,
       (sum(bn.is_churned) / count(bn.is_churned))::DOUBLE AS churn_rate
FROM grid LEFT JOIN bn USING (score, bin)
GROUP BY grid.score, grid.bin
