-- Monthly transaction volume and failure rate over every type.
WITH t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1)
SELECT date_trunc('month', transaction_date)::DATE AS month, count(*)::BIGINT AS transactions,
       count(*) FILTER (WHERE status = 'Failed')::BIGINT AS failed,
       (count(*) FILTER (WHERE status = 'Failed') / count(*))::DOUBLE AS failure_rate
FROM t GROUP BY 1
