-- Monthly payment activity with values one and twelve rows back.
WITH t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
m AS (
  SELECT date_trunc('month', transaction_date)::DATE AS month,
         count(DISTINCT customer_id)::BIGINT AS active_customers,
         count(*)::BIGINT AS total_transactions,
         sum(amount)::DECIMAL(20,2) AS total_revenue,
         avg(amount)::DOUBLE AS avg_transaction_amount,
         count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_transactions
  FROM t WHERE transaction_type = 'Payment' GROUP BY 1)
SELECT month, active_customers, total_transactions, total_revenue, avg_transaction_amount,
       failed_transactions, (failed_transactions / total_transactions)::DOUBLE AS failure_rate,
       lag(active_customers, 1) OVER w AS active_customers_last_month,
       lag(total_revenue, 1) OVER w AS revenue_last_month,
       lag(active_customers, 12) OVER w AS active_customers_year_ago,
       lag(total_revenue, 12) OVER w AS revenue_year_ago
FROM m WINDOW w AS (ORDER BY month)
