-- Rows read, loaded and rejected per store table after the keyed upsert.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
cl AS (SELECT customer_id FROM c WHERE NOT (customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR province IS NULL OR account_creation_date IS NULL OR subscription_type IS NULL OR monthly_charges IS NULL OR payment_method IS NULL)),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT * FROM churn_labels
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT 'customers' AS table_name, (SELECT count(*) FROM customers)::BIGINT AS rows_read,
       count(*) FILTER (WHERE NOT (customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR province IS NULL OR account_creation_date IS NULL OR subscription_type IS NULL OR monthly_charges IS NULL OR payment_method IS NULL))::BIGINT AS rows_loaded,
       count(*) FILTER (WHERE customer_id IS NULL OR first_name IS NULL OR last_name IS NULL OR email IS NULL OR province IS NULL OR account_creation_date IS NULL OR subscription_type IS NULL OR monthly_charges IS NULL OR payment_method IS NULL)::BIGINT AS rows_rejected FROM c
UNION ALL
SELECT 'account_transactions', (SELECT count(*) FROM account_transactions)::BIGINT,
       count(*) FILTER (WHERE NOT (transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL OR transaction_type IS NULL OR amount IS NULL OR payment_method IS NULL OR status IS NULL) AND customer_id IN (SELECT customer_id FROM cl))::BIGINT,
       count(*) FILTER (WHERE (transaction_id IS NULL OR customer_id IS NULL OR transaction_date IS NULL OR transaction_type IS NULL OR amount IS NULL OR payment_method IS NULL OR status IS NULL) OR customer_id NOT IN (SELECT customer_id FROM cl))::BIGINT FROM t
UNION ALL
SELECT 'support_tickets', (SELECT count(*) FROM support_tickets)::BIGINT,
       count(*) FILTER (WHERE NOT (ticket_id IS NULL OR customer_id IS NULL OR created_date IS NULL OR issue_category IS NULL OR priority IS NULL OR status IS NULL) AND customer_id IN (SELECT customer_id FROM cl))::BIGINT,
       count(*) FILTER (WHERE (ticket_id IS NULL OR customer_id IS NULL OR created_date IS NULL OR issue_category IS NULL OR priority IS NULL OR status IS NULL) OR customer_id NOT IN (SELECT customer_id FROM cl))::BIGINT FROM s
UNION ALL
SELECT 'churn_labels', (SELECT count(*) FROM churn_labels)::BIGINT,
       count(*) FILTER (WHERE NOT (customer_id IS NULL OR is_churned IS NULL OR prediction_date IS NULL) AND customer_id IN (SELECT customer_id FROM cl))::BIGINT,
       count(*) FILTER (WHERE (customer_id IS NULL OR is_churned IS NULL OR prediction_date IS NULL) OR customer_id NOT IN (SELECT customer_id FROM cl))::BIGINT FROM l
