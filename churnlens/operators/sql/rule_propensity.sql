-- Rule-based churn propensity capped at 0.6.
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
         (0.1 + 0.05 * coalesce(failed, 0) + 0.02 * coalesce(tickets, 0) + 0.1 * coalesce(billing, 0)
          + 0.3 * coalesce(cancel, 0) + CASE WHEN sat IS NOT NULL AND sat < 3 THEN 0.15 ELSE 0 END)
         * CASE WHEN datediff('day', account_creation_date, DATE '2024-01-01') / 30.0 > 12 THEN 0.8 ELSE 1 END
         * CASE WHEN subscription_type = 'Enterprise' THEN 0.7 ELSE 1 END AS p
  FROM c LEFT JOIN tf USING (customer_id) LEFT JOIN sf USING (customer_id))
SELECT customer_id, least(p, 0.6)::DOUBLE AS propensity FROM p
