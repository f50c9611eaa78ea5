-- Per-customer transaction totals over distinct transactions.
WITH t AS (SELECT * FROM account_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT customer_id,
       count(*)::BIGINT AS total_transactions,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'Payment'), 0)::DECIMAL(20,2) AS total_payments,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'Refund'), 0)::DECIMAL(20,2) AS total_refunds,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_transactions,
       avg(amount)::DOUBLE AS avg_transaction_amount,
       max(transaction_date) AS last_transaction_date,
       count(*) FILTER (WHERE transaction_date >= DATE '2024-01-01' - INTERVAL 30 DAY)::BIGINT AS transactions_last_30_days
FROM t GROUP BY customer_id
