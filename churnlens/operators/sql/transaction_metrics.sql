-- Detailed per-customer transaction metrics.
WITH t AS (SELECT * FROM account_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT customer_id,
       count(*)::BIGINT AS total_transactions,
       coalesce(sum(amount) FILTER (WHERE transaction_type = 'Payment' AND status = 'Completed'), 0)::DECIMAL(20,2) AS successful_payments,
       coalesce(sum(abs(amount)) FILTER (WHERE transaction_type = 'Refund'), 0)::DECIMAL(20,2) AS total_refunds,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed_transactions,
       (count(*) FILTER (WHERE status = 'Failed') / count(*))::DOUBLE AS failure_rate,
       avg(amount) FILTER (WHERE transaction_type = 'Payment')::DOUBLE AS avg_payment_amount,
       stddev_samp(amount::DOUBLE) FILTER (WHERE transaction_type = 'Payment') AS payment_amount_stddev,
       min(transaction_date) AS first_transaction_date,
       max(transaction_date) AS last_transaction_date,
       count(DISTINCT date_trunc('month', transaction_date))::BIGINT AS active_months,
       count(*) FILTER (WHERE transaction_date >= DATE '2023-12-02')::BIGINT AS transactions_last_30_days,
       count(*) FILTER (WHERE transaction_date >= DATE '2023-11-02')::BIGINT AS transactions_last_60_days,
       count(*) FILTER (WHERE transaction_date >= DATE '2023-10-03')::BIGINT AS transactions_last_90_days,
       count(DISTINCT payment_method)::BIGINT AS unique_payment_methods,
       avg(amount) FILTER (WHERE transaction_type = 'Payment' AND transaction_date >= DATE '2023-12-02')::DOUBLE AS avg_payment_last_30_days,
       avg(amount) FILTER (WHERE transaction_type = 'Payment' AND transaction_date >= DATE '2023-11-02'
                           AND transaction_date < DATE '2023-12-02')::DOUBLE AS avg_payment_30_60_days_ago
FROM t GROUP BY customer_id
