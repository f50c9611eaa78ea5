-- Pairwise Pearson correlations of seven visual-profile features and the label.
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
  FROM b)
SELECT 'monthly_charges' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'monthly_charges' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(monthly_charges) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE monthly_charges IS NOT NULL) > 0 THEN corr(monthly_charges, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_amount' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(total_amount) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE total_amount IS NOT NULL) > 0 THEN corr(total_amount, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'failure_rate' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(failure_rate) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE failure_rate IS NOT NULL) > 0 THEN corr(failure_rate, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'total_tickets' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(total_tickets) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE total_tickets IS NOT NULL) > 0 THEN corr(total_tickets, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'avg_satisfaction' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(avg_satisfaction) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 THEN corr(avg_satisfaction, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'customer_value_score' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(customer_value_score) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE customer_value_score IS NOT NULL) > 0 THEN corr(customer_value_score, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'risk_score' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(risk_score) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE risk_score IS NOT NULL) > 0 THEN corr(risk_score, is_churned) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'monthly_charges' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE monthly_charges IS NOT NULL) > 0 AND stddev_samp(monthly_charges) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, monthly_charges) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'total_amount' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE total_amount IS NOT NULL) > 0 AND stddev_samp(total_amount) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, total_amount) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'failure_rate' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE failure_rate IS NOT NULL) > 0 AND stddev_samp(failure_rate) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, failure_rate) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'total_tickets' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE total_tickets IS NOT NULL) > 0 AND stddev_samp(total_tickets) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, total_tickets) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'avg_satisfaction' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE avg_satisfaction IS NOT NULL) > 0 AND stddev_samp(avg_satisfaction) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, avg_satisfaction) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'customer_value_score' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE customer_value_score IS NOT NULL) > 0 AND stddev_samp(customer_value_score) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, customer_value_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'risk_score' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE risk_score IS NOT NULL) > 0 AND stddev_samp(risk_score) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, risk_score) END::DOUBLE AS correlation FROM v
UNION ALL
SELECT 'is_churned' AS feature_a, 'is_churned' AS feature_b, CASE WHEN stddev_samp(is_churned) FILTER (WHERE is_churned IS NOT NULL) > 0 AND stddev_samp(is_churned) FILTER (WHERE is_churned IS NOT NULL) > 0 THEN corr(is_churned, is_churned) END::DOUBLE AS correlation FROM v
