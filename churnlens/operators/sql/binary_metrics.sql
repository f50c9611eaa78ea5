-- Threshold metrics of the rule propensity against the labels.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
tf AS (SELECT customer_id, count(*) FILTER (WHERE status = 'Failed') AS failed FROM t GROUP BY customer_id),
sf AS (SELECT customer_id, count(*) AS tickets,
              count(*) FILTER (WHERE issue_category = 'Billing') AS billing,
              count(*) FILTER (WHERE issue_category = 'Cancellation') AS cancel,
              avg(satisfaction_score) AS sat
       FROM s GROUP BY customer_id),
p AS (
  SELECT c.customer_id,
         least((0.1 + 0.05 * coalesce(failed, 0) + 0.02 * coalesce(tickets, 0) + 0.1 * coalesce(billing, 0)
          + 0.3 * coalesce(cancel, 0) + CASE WHEN sat IS NOT NULL AND sat < 3 THEN 0.15 ELSE 0 END)
         * CASE WHEN datediff('day', account_creation_date, DATE '2024-01-01') / 30.0 > 12 THEN 0.8 ELSE 1 END
         * CASE WHEN subscription_type = 'Enterprise' THEN 0.7 ELSE 1 END, 0.6)::DOUBLE AS score
  FROM c LEFT JOIN tf USING (customer_id) LEFT JOIN sf USING (customer_id)),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
sc AS (SELECT p.score, l.is_churned AS actual FROM p JOIN l USING (customer_id)),
k AS (SELECT count(*) FILTER (WHERE actual AND score > 0.5) AS tp,
             count(*) FILTER (WHERE NOT actual AND score > 0.5) AS fp,
             count(*) FILTER (WHERE NOT actual AND score <= 0.5) AS tn,
             count(*) FILTER (WHERE actual AND score <= 0.5) AS fn FROM sc)
,
m AS (SELECT *, CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS pr,
                CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS rc FROM k)
SELECT tp::BIGINT AS tp, fp::BIGINT AS fp, tn::BIGINT AS tn, fn::BIGINT AS fn,
       CASE WHEN tp + fp + tn + fn = 0 THEN 0 ELSE (tp + tn) / (tp + fp + tn + fn) END::DOUBLE AS accuracy,
       pr::DOUBLE AS precision, rc::DOUBLE AS recall,
       CASE WHEN pr + rc = 0 THEN 0 ELSE 2 * pr * rc / (pr + rc) END::DOUBLE AS f1
FROM m
