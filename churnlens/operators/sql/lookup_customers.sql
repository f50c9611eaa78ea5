-- RFM rows ranked over all customers, for the customers named in requests.
WITH ranked AS (
WITH t AS (SELECT * FROM account_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
r AS (
  SELECT customer_id,
         datediff('day', max(transaction_date), DATE '2024-01-01')::INTEGER AS recency_days,
         count(*)::BIGINT AS frequency,
         coalesce(sum(amount) FILTER (WHERE transaction_type = 'Payment' AND status = 'Completed'), 0)::DECIMAL(20,2) AS monetary
  FROM t GROUP BY customer_id)
SELECT customer_id, recency_days, frequency, monetary,
       ntile(5) OVER (ORDER BY recency_days DESC, customer_id)::INTEGER AS r_score,
       ntile(5) OVER (ORDER BY frequency, customer_id)::INTEGER AS f_score,
       ntile(5) OVER (ORDER BY monetary, customer_id)::INTEGER AS m_score
FROM r
)
SELECT * FROM ranked WHERE customer_id IN (SELECT customer_id FROM score_requests WHERE customer_id IS NOT NULL)
