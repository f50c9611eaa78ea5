WITH people AS (
  SELECT * FROM customers QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
stored AS (
  SELECT *, account_status IS NOT DISTINCT FROM 'Closed' AS closed FROM people
  WHERE first_name IS NOT NULL AND last_name IS NOT NULL AND email IS NOT NULL AND province IS NOT NULL
    AND account_creation_date IS NOT NULL AND subscription_type IS NOT NULL AND monthly_charges IS NOT NULL AND payment_method IS NOT NULL),
payments AS (
  SELECT DISTINCT transaction_id, customer_id, closed FROM account_transactions JOIN stored s USING (customer_id)
  WHERE amount IS NOT NULL),
tickets AS (
  SELECT DISTINCT ticket_id, customer_id, closed FROM support_tickets JOIN stored s USING (customer_id)),
labels AS (
  SELECT DISTINCT customer_id, closed FROM churn_labels JOIN stored s USING (customer_id)),
rows AS (
  SELECT 'customers' AS table_name, customer_id, closed FROM stored
  UNION ALL SELECT 'account_transactions', customer_id, closed FROM payments
  UNION ALL SELECT 'support_tickets', customer_id, closed FROM tickets
  UNION ALL SELECT 'churn_labels', customer_id, closed FROM labels)
SELECT table_name, count(*) AS rows_loaded, count(*) FILTER (closed) AS rows_erased, count(*) FILTER (NOT closed) AS rows_current,
       count(DISTINCT customer_id) FILTER (NOT closed) AS customers_current
FROM rows GROUP BY ALL
