-- Child rows whose customer_id is absent from customers.
SELECT DISTINCT 'account_transactions' AS table_name, transaction_id AS row_id, customer_id
FROM account_transactions WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION
SELECT DISTINCT 'support_tickets', ticket_id, customer_id
FROM support_tickets WHERE customer_id NOT IN (SELECT customer_id FROM customers)
UNION
SELECT DISTINCT 'churn_labels', customer_id, customer_id
FROM churn_labels WHERE customer_id NOT IN (SELECT customer_id FROM customers)
