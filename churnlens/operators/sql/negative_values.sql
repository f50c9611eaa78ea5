-- Negative charges and amounts, refunds counted apart.
SELECT 'negative_monthly_charges' AS metric, count(*) FILTER (WHERE monthly_charges < 0)::BIGINT AS value FROM customers
UNION ALL SELECT 'negative_total_charges', count(*) FILTER (WHERE total_charges < 0)::BIGINT FROM customers
UNION ALL SELECT 'negative_refund_amounts', count(*) FILTER (WHERE transaction_type = 'Refund' AND amount < 0)::BIGINT FROM account_transactions
UNION ALL SELECT 'negative_other_amounts', count(*) FILTER (WHERE transaction_type <> 'Refund' AND amount < 0)::BIGINT FROM account_transactions
