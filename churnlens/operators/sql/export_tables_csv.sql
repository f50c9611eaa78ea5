-- Rows written per exported table: every row, repeats included.
SELECT 'customers' AS table_name, count(*)::BIGINT AS rows_written FROM customers
UNION ALL
SELECT 'account_transactions' AS table_name, count(*)::BIGINT AS rows_written FROM account_transactions
UNION ALL
SELECT 'support_tickets' AS table_name, count(*)::BIGINT AS rows_written FROM support_tickets
UNION ALL
SELECT 'churn_labels' AS table_name, count(*)::BIGINT AS rows_written FROM churn_labels
UNION ALL
SELECT 'score_requests' AS table_name, count(*)::BIGINT AS rows_written FROM score_requests
UNION ALL
SELECT 'prediction_log' AS table_name, count(*)::BIGINT AS rows_written FROM prediction_log
UNION ALL
SELECT 'feedback_log' AS table_name, count(*)::BIGINT AS rows_written FROM feedback_log
UNION ALL
SELECT 'request_log' AS table_name, count(*)::BIGINT AS rows_written FROM request_log
UNION ALL
SELECT 'api_keys' AS table_name, count(*)::BIGINT AS rows_written FROM api_keys
