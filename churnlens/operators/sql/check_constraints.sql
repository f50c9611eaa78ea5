-- Violations of the store's declared rules, one row per rule and column checked.
SELECT 'customers' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'first_name' AS column_name, count(*) FILTER (WHERE first_name IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'last_name' AS column_name, count(*) FILTER (WHERE last_name IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'email' AS column_name, count(*) FILTER (WHERE email IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'province' AS column_name, count(*) FILTER (WHERE province IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'account_creation_date' AS column_name, count(*) FILTER (WHERE account_creation_date IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'subscription_type' AS column_name, count(*) FILTER (WHERE subscription_type IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'monthly_charges' AS column_name, count(*) FILTER (WHERE monthly_charges IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers' AS table_name, 'not_null' AS rule, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL)::BIGINT AS violations FROM customers
UNION ALL
SELECT 'customers', 'primary_key', 'customer_id', (count(*) - count(DISTINCT customer_id))::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'unique', 'email', (count(*) - count(DISTINCT email))::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 20)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'first_name', count(*) FILTER (WHERE length(first_name) > 50)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'last_name', count(*) FILTER (WHERE length(last_name) > 50)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'email', count(*) FILTER (WHERE length(email) > 100)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'phone', count(*) FILTER (WHERE length(phone) > 25)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'province', count(*) FILTER (WHERE length(province) > 2)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'city', count(*) FILTER (WHERE length(city) > 50)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'postal_code', count(*) FILTER (WHERE length(postal_code) > 7)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'subscription_type', count(*) FILTER (WHERE length(subscription_type) > 20)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'payment_method', count(*) FILTER (WHERE length(payment_method) > 20)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'referral_code', count(*) FILTER (WHERE length(referral_code) > 20)::BIGINT FROM customers
UNION ALL
SELECT 'customers', 'max_length', 'account_status', count(*) FILTER (WHERE length(account_status) > 20)::BIGINT FROM customers
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'transaction_id' AS column_name, count(*) FILTER (WHERE transaction_id IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'transaction_date' AS column_name, count(*) FILTER (WHERE transaction_date IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'transaction_type' AS column_name, count(*) FILTER (WHERE transaction_type IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'amount' AS column_name, count(*) FILTER (WHERE amount IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'payment_method' AS column_name, count(*) FILTER (WHERE payment_method IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL)::BIGINT AS violations FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'primary_key', 'transaction_id', (count(*) - count(DISTINCT transaction_id))::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'transaction_id', count(*) FILTER (WHERE length(transaction_id) > 30)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 20)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'transaction_type', count(*) FILTER (WHERE length(transaction_type) > 20)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'currency', count(*) FILTER (WHERE length(currency) > 3)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'payment_method', count(*) FILTER (WHERE length(payment_method) > 20)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'status', count(*) FILTER (WHERE length(status) > 20)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'merchant_category', count(*) FILTER (WHERE length(merchant_category) > 50)::BIGINT FROM account_transactions
UNION ALL
SELECT 'account_transactions', 'max_length', 'failure_reason', count(*) FILTER (WHERE length(failure_reason) > 100)::BIGINT FROM account_transactions
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'ticket_id' AS column_name, count(*) FILTER (WHERE ticket_id IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'created_date' AS column_name, count(*) FILTER (WHERE created_date IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'issue_category' AS column_name, count(*) FILTER (WHERE issue_category IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'priority' AS column_name, count(*) FILTER (WHERE priority IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 'not_null' AS rule, 'status' AS column_name, count(*) FILTER (WHERE status IS NULL)::BIGINT AS violations FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'primary_key', 'ticket_id', (count(*) - count(DISTINCT ticket_id))::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'ticket_id', count(*) FILTER (WHERE length(ticket_id) > 30)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 20)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'issue_category', count(*) FILTER (WHERE length(issue_category) > 50)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'priority', count(*) FILTER (WHERE length(priority) > 10)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'status', count(*) FILTER (WHERE length(status) > 20)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'agent_id', count(*) FILTER (WHERE length(agent_id) > 20)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'max_length', 'channel', count(*) FILTER (WHERE length(channel) > 20)::BIGINT FROM support_tickets
UNION ALL
SELECT 'support_tickets', 'range', 'satisfaction_score', count(*) FILTER (WHERE satisfaction_score IS NOT NULL AND (satisfaction_score < 1 OR satisfaction_score > 5))::BIGINT FROM support_tickets
UNION ALL
SELECT 'churn_labels' AS table_name, 'not_null' AS rule, 'customer_id' AS column_name, count(*) FILTER (WHERE customer_id IS NULL)::BIGINT AS violations FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 'not_null' AS rule, 'is_churned' AS column_name, count(*) FILTER (WHERE is_churned IS NULL)::BIGINT AS violations FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 'not_null' AS rule, 'prediction_date' AS column_name, count(*) FILTER (WHERE prediction_date IS NULL)::BIGINT AS violations FROM churn_labels
UNION ALL
SELECT 'churn_labels', 'primary_key', 'customer_id', (count(*) - count(DISTINCT customer_id))::BIGINT FROM churn_labels
UNION ALL
SELECT 'churn_labels', 'max_length', 'customer_id', count(*) FILTER (WHERE length(customer_id) > 20)::BIGINT FROM churn_labels
UNION ALL
SELECT 'churn_labels', 'max_length', 'churn_reason', count(*) FILTER (WHERE length(churn_reason) > 100)::BIGINT FROM churn_labels
UNION ALL
SELECT 'churn_labels', 'max_length', 'churn_type', count(*) FILTER (WHERE length(churn_type) > 20)::BIGINT FROM churn_labels
