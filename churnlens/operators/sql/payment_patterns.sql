-- Payment-day habits per customer with at least one payment.
WITH t AS (SELECT * FROM account_transactions
           QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT customer_id,
       avg(day(transaction_date))::DOUBLE AS avg_payment_day_of_month,
       stddev_samp(day(transaction_date)::DOUBLE) AS payment_day_consistency,
       count(DISTINCT payment_method)::BIGINT AS payment_method_changes,
       max(transaction_date) FILTER (WHERE status = 'Failed') AS last_failed_payment_date,
       count(*) FILTER (WHERE status = 'Failed' AND transaction_date >= DATE '2023-10-03')::BIGINT AS failed_payments_last_90_days
FROM t WHERE transaction_type = 'Payment' GROUP BY customer_id
