-- Rows, distinct keys, duplicate keys and three null counts per table, as stored.
SELECT * FROM (
  SELECT 'customers' AS table_name, unnest(['total_rows', 'distinct_keys', 'duplicate_keys',
           'null_email', 'null_phone', 'null_last_login_date']) AS metric,
         unnest([count(*), count(DISTINCT customer_id), count(*) - count(DISTINCT customer_id),
           count(*) FILTER (WHERE email IS NULL), count(*) FILTER (WHERE phone IS NULL),
           count(*) FILTER (WHERE last_login_date IS NULL)])::BIGINT AS value
  FROM customers
  UNION ALL
  SELECT 'account_transactions', unnest(['total_rows', 'distinct_keys', 'duplicate_keys',
           'null_amount', 'null_status', 'null_transaction_date']),
         unnest([count(*), count(DISTINCT transaction_id), count(*) - count(DISTINCT transaction_id),
           count(*) FILTER (WHERE amount IS NULL), count(*) FILTER (WHERE status IS NULL),
           count(*) FILTER (WHERE transaction_date IS NULL)])::BIGINT
  FROM account_transactions
  UNION ALL
  SELECT 'support_tickets', unnest(['total_rows', 'distinct_keys', 'duplicate_keys',
           'null_satisfaction_score', 'null_resolution_date', 'null_resolution_time_hours']),
         unnest([count(*), count(DISTINCT ticket_id), count(*) - count(DISTINCT ticket_id),
           count(*) FILTER (WHERE satisfaction_score IS NULL), count(*) FILTER (WHERE resolution_date IS NULL),
           count(*) FILTER (WHERE resolution_time_hours IS NULL)])::BIGINT
  FROM support_tickets)
