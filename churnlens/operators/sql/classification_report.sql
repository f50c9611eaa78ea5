-- Per-class and averaged precision, recall, F1 of the rule propensity.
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
m AS (SELECT *, tp + fp + tn + fn AS n,
        CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
        CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
        CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
        CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0 FROM k),
f AS (SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1,
               CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f0,
               CASE WHEN n = 0 THEN 0 ELSE (tp + tn) / n END AS acc FROM m)
SELECT '0' AS class_label, p0::DOUBLE AS precision, r0::DOUBLE AS recall, f0::DOUBLE AS f1, (tn + fp)::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, (tp + fn)::BIGINT FROM f
UNION ALL SELECT 'accuracy', acc, acc, acc, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg',
  CASE WHEN n = 0 THEN 0 ELSE (p0 * (tn + fp) + p1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (r0 * (tn + fp) + r1 * (tp + fn)) / n END,
  CASE WHEN n = 0 THEN 0 ELSE (f0 * (tn + fp) + f1 * (tp + fn)) / n END, n::BIGINT FROM f
