-- Fixed-threshold R, F, M and risk scores, segments and risk levels.
WITH c AS (SELECT DISTINCT customer_id FROM customers),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
ta AS (SELECT customer_id, max(transaction_date) AS last_date, count(*) AS freq,
              sum(amount) FILTER (WHERE transaction_type = 'Payment' AND status = 'Completed') AS money,
              count(*) FILTER (WHERE status = 'Failed') AS failed
       FROM t GROUP BY customer_id),
sa AS (SELECT customer_id, count(*) FILTER (WHERE issue_category = 'Cancellation') AS cancel,
              count(*) FILTER (WHERE issue_category = 'Billing') AS billing,
              avg(satisfaction_score) AS sat
       FROM s GROUP BY customer_id),
b AS (
  SELECT c.customer_id,
         coalesce(datediff('day', last_date, DATE '2024-01-01'), 999) AS days,
         coalesce(freq, 0) AS freq, coalesce(money, 0) AS money,
         coalesce(cancel, 0) AS cancel, coalesce(billing, 0) AS billing,
         coalesce(failed, 0) AS failed, coalesce(sat, 0) AS sat
  FROM c LEFT JOIN ta USING (customer_id) LEFT JOIN sa USING (customer_id)),
sc AS (
  SELECT customer_id,
         (CASE WHEN days <= 30 THEN 5 WHEN days <= 60 THEN 4 WHEN days <= 90 THEN 3 WHEN days <= 180 THEN 2 ELSE 1 END)::INTEGER AS recency_score,
         (CASE WHEN freq >= 20 THEN 5 WHEN freq >= 15 THEN 4 WHEN freq >= 10 THEN 3 WHEN freq >= 5 THEN 2 ELSE 1 END)::INTEGER AS frequency_score,
         (CASE WHEN money >= 2000 THEN 5 WHEN money >= 1000 THEN 4 WHEN money >= 500 THEN 3 WHEN money >= 100 THEN 2 ELSE 1 END)::INTEGER AS monetary_score,
         (CASE WHEN cancel > 0 THEN 5 WHEN billing > 2 THEN 4 WHEN failed > 3 THEN 3 WHEN sat < 3 THEN 2 ELSE 1 END)::INTEGER AS risk_score
  FROM b)
SELECT customer_id, recency_score, frequency_score, monetary_score, risk_score,
       CASE WHEN recency_score >= 4 AND frequency_score >= 4 AND monetary_score >= 4 THEN 'VIP Champions'
            WHEN recency_score >= 3 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'Loyal Customers'
            WHEN recency_score >= 4 AND frequency_score <= 2 THEN 'New Customers'
            WHEN recency_score <= 2 AND frequency_score >= 3 AND monetary_score >= 3 THEN 'At Risk'
            WHEN recency_score <= 2 AND frequency_score <= 2 THEN 'Lost Customers'
            WHEN monetary_score >= 4 AND frequency_score <= 2 THEN 'Big Spenders'
            ELSE 'Regular Customers' END AS segment,
       CASE WHEN risk_score >= 4 THEN 'High Risk' WHEN risk_score = 3 THEN 'Medium Risk'
            WHEN risk_score = 2 THEN 'Low Risk' ELSE 'Very Low Risk' END AS risk_level
FROM sc
