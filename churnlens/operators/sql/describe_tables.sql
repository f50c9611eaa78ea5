-- Every column of every table in order, with type, null flag and row count.
SELECT 'customers' AS table_name, 1::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 2::INTEGER AS position, 'first_name' AS column_name, 'string' AS data_type, count(*) > count(first_name) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 3::INTEGER AS position, 'last_name' AS column_name, 'string' AS data_type, count(*) > count(last_name) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 4::INTEGER AS position, 'email' AS column_name, 'string' AS data_type, count(*) > count(email) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 5::INTEGER AS position, 'phone' AS column_name, 'string' AS data_type, count(*) > count(phone) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 6::INTEGER AS position, 'date_of_birth' AS column_name, 'date' AS data_type, count(*) > count(date_of_birth) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 7::INTEGER AS position, 'province' AS column_name, 'string' AS data_type, count(*) > count(province) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 8::INTEGER AS position, 'city' AS column_name, 'string' AS data_type, count(*) > count(city) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 9::INTEGER AS position, 'postal_code' AS column_name, 'string' AS data_type, count(*) > count(postal_code) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 10::INTEGER AS position, 'account_creation_date' AS column_name, 'date' AS data_type, count(*) > count(account_creation_date) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 11::INTEGER AS position, 'subscription_type' AS column_name, 'string' AS data_type, count(*) > count(subscription_type) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 12::INTEGER AS position, 'monthly_charges' AS column_name, 'decimal(10,2)' AS data_type, count(*) > count(monthly_charges) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 13::INTEGER AS position, 'total_charges' AS column_name, 'decimal(10,2)' AS data_type, count(*) > count(total_charges) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 14::INTEGER AS position, 'contract_length' AS column_name, 'int' AS data_type, count(*) > count(contract_length) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 15::INTEGER AS position, 'payment_method' AS column_name, 'string' AS data_type, count(*) > count(payment_method) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 16::INTEGER AS position, 'paperless_billing' AS column_name, 'boolean' AS data_type, count(*) > count(paperless_billing) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 17::INTEGER AS position, 'auto_pay' AS column_name, 'boolean' AS data_type, count(*) > count(auto_pay) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 18::INTEGER AS position, 'referral_code' AS column_name, 'string' AS data_type, count(*) > count(referral_code) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 19::INTEGER AS position, 'last_login_date' AS column_name, 'date' AS data_type, count(*) > count(last_login_date) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 20::INTEGER AS position, 'account_status' AS column_name, 'string' AS data_type, count(*) > count(account_status) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 21::INTEGER AS position, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(created_at) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'customers' AS table_name, 22::INTEGER AS position, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(updated_at) AS has_nulls, count(*)::BIGINT AS row_count FROM customers
UNION ALL
SELECT 'account_transactions' AS table_name, 1::INTEGER AS position, 'transaction_id' AS column_name, 'string' AS data_type, count(*) > count(transaction_id) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 2::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 3::INTEGER AS position, 'transaction_date' AS column_name, 'date' AS data_type, count(*) > count(transaction_date) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 4::INTEGER AS position, 'transaction_type' AS column_name, 'string' AS data_type, count(*) > count(transaction_type) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 5::INTEGER AS position, 'amount' AS column_name, 'decimal(10,2)' AS data_type, count(*) > count(amount) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 6::INTEGER AS position, 'currency' AS column_name, 'string' AS data_type, count(*) > count(currency) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 7::INTEGER AS position, 'payment_method' AS column_name, 'string' AS data_type, count(*) > count(payment_method) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 8::INTEGER AS position, 'status' AS column_name, 'string' AS data_type, count(*) > count(status) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 9::INTEGER AS position, 'description' AS column_name, 'string' AS data_type, count(*) > count(description) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 10::INTEGER AS position, 'merchant_category' AS column_name, 'string' AS data_type, count(*) > count(merchant_category) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 11::INTEGER AS position, 'is_recurring' AS column_name, 'boolean' AS data_type, count(*) > count(is_recurring) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 12::INTEGER AS position, 'failure_reason' AS column_name, 'string' AS data_type, count(*) > count(failure_reason) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 13::INTEGER AS position, 'processing_fee' AS column_name, 'decimal(10,2)' AS data_type, count(*) > count(processing_fee) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'account_transactions' AS table_name, 14::INTEGER AS position, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(created_at) AS has_nulls, count(*)::BIGINT AS row_count FROM account_transactions
UNION ALL
SELECT 'support_tickets' AS table_name, 1::INTEGER AS position, 'ticket_id' AS column_name, 'string' AS data_type, count(*) > count(ticket_id) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 2::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 3::INTEGER AS position, 'created_date' AS column_name, 'date' AS data_type, count(*) > count(created_date) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 4::INTEGER AS position, 'issue_category' AS column_name, 'string' AS data_type, count(*) > count(issue_category) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 5::INTEGER AS position, 'priority' AS column_name, 'string' AS data_type, count(*) > count(priority) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 6::INTEGER AS position, 'status' AS column_name, 'string' AS data_type, count(*) > count(status) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 7::INTEGER AS position, 'resolution_date' AS column_name, 'date' AS data_type, count(*) > count(resolution_date) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 8::INTEGER AS position, 'satisfaction_score' AS column_name, 'int' AS data_type, count(*) > count(satisfaction_score) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 9::INTEGER AS position, 'agent_id' AS column_name, 'string' AS data_type, count(*) > count(agent_id) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 10::INTEGER AS position, 'channel' AS column_name, 'string' AS data_type, count(*) > count(channel) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 11::INTEGER AS position, 'first_response_time_hours' AS column_name, 'int' AS data_type, count(*) > count(first_response_time_hours) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 12::INTEGER AS position, 'resolution_time_hours' AS column_name, 'int' AS data_type, count(*) > count(resolution_time_hours) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 13::INTEGER AS position, 'escalated' AS column_name, 'boolean' AS data_type, count(*) > count(escalated) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 14::INTEGER AS position, 'description' AS column_name, 'string' AS data_type, count(*) > count(description) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 15::INTEGER AS position, 'resolution_notes' AS column_name, 'string' AS data_type, count(*) > count(resolution_notes) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 16::INTEGER AS position, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(created_at) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'support_tickets' AS table_name, 17::INTEGER AS position, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(updated_at) AS has_nulls, count(*)::BIGINT AS row_count FROM support_tickets
UNION ALL
SELECT 'churn_labels' AS table_name, 1::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 2::INTEGER AS position, 'churn_date' AS column_name, 'date' AS data_type, count(*) > count(churn_date) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 3::INTEGER AS position, 'is_churned' AS column_name, 'boolean' AS data_type, count(*) > count(is_churned) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 4::INTEGER AS position, 'churn_reason' AS column_name, 'string' AS data_type, count(*) > count(churn_reason) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 5::INTEGER AS position, 'churn_type' AS column_name, 'string' AS data_type, count(*) > count(churn_type) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 6::INTEGER AS position, 'days_since_last_transaction' AS column_name, 'int' AS data_type, count(*) > count(days_since_last_transaction) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 7::INTEGER AS position, 'last_transaction_date' AS column_name, 'date' AS data_type, count(*) > count(last_transaction_date) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 8::INTEGER AS position, 'total_customer_value' AS column_name, 'decimal(10,2)' AS data_type, count(*) > count(total_customer_value) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 9::INTEGER AS position, 'customer_lifetime_months' AS column_name, 'double' AS data_type, count(*) > count(customer_lifetime_months) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 10::INTEGER AS position, 'win_back_eligible' AS column_name, 'boolean' AS data_type, count(*) > count(win_back_eligible) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 11::INTEGER AS position, 'prediction_date' AS column_name, 'date' AS data_type, count(*) > count(prediction_date) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 12::INTEGER AS position, 'actual_churn_date' AS column_name, 'date' AS data_type, count(*) > count(actual_churn_date) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 13::INTEGER AS position, 'created_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(created_at) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'churn_labels' AS table_name, 14::INTEGER AS position, 'updated_at' AS column_name, 'timestamp_ntz' AS data_type, count(*) > count(updated_at) AS has_nulls, count(*)::BIGINT AS row_count FROM churn_labels
UNION ALL
SELECT 'score_requests' AS table_name, 1::INTEGER AS position, 'request_id' AS column_name, 'string' AS data_type, count(*) > count(request_id) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 2::INTEGER AS position, 'received_at' AS column_name, 'timestamp' AS data_type, count(*) > count(received_at) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 3::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 4::INTEGER AS position, 'monthly_charges' AS column_name, 'double' AS data_type, count(*) > count(monthly_charges) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 5::INTEGER AS position, 'total_charges' AS column_name, 'double' AS data_type, count(*) > count(total_charges) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 6::INTEGER AS position, 'total_amount' AS column_name, 'double' AS data_type, count(*) > count(total_amount) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 7::INTEGER AS position, 'avg_amount' AS column_name, 'double' AS data_type, count(*) > count(avg_amount) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 8::INTEGER AS position, 'std_amount' AS column_name, 'double' AS data_type, count(*) > count(std_amount) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 9::INTEGER AS position, 'failure_rate' AS column_name, 'double' AS data_type, count(*) > count(failure_rate) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 10::INTEGER AS position, 'avg_satisfaction' AS column_name, 'double' AS data_type, count(*) > count(avg_satisfaction) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 11::INTEGER AS position, 'min_satisfaction' AS column_name, 'double' AS data_type, count(*) > count(min_satisfaction) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 12::INTEGER AS position, 'avg_resolution_time' AS column_name, 'double' AS data_type, count(*) > count(avg_resolution_time) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 13::INTEGER AS position, 'customer_value_score' AS column_name, 'double' AS data_type, count(*) > count(customer_value_score) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 14::INTEGER AS position, 'risk_score' AS column_name, 'double' AS data_type, count(*) > count(risk_score) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 15::INTEGER AS position, 'contract_length' AS column_name, 'int' AS data_type, count(*) > count(contract_length) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 16::INTEGER AS position, 'account_age_days' AS column_name, 'int' AS data_type, count(*) > count(account_age_days) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 17::INTEGER AS position, 'days_since_last_login' AS column_name, 'int' AS data_type, count(*) > count(days_since_last_login) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 18::INTEGER AS position, 'never_logged_in' AS column_name, 'int' AS data_type, count(*) > count(never_logged_in) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 19::INTEGER AS position, 'age' AS column_name, 'int' AS data_type, count(*) > count(age) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 20::INTEGER AS position, 'total_transactions' AS column_name, 'int' AS data_type, count(*) > count(total_transactions) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 21::INTEGER AS position, 'days_since_last_transaction' AS column_name, 'int' AS data_type, count(*) > count(days_since_last_transaction) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 22::INTEGER AS position, 'failed_transactions' AS column_name, 'int' AS data_type, count(*) > count(failed_transactions) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 23::INTEGER AS position, 'total_tickets' AS column_name, 'int' AS data_type, count(*) > count(total_tickets) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 24::INTEGER AS position, 'billing_tickets' AS column_name, 'int' AS data_type, count(*) > count(billing_tickets) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 25::INTEGER AS position, 'technical_tickets' AS column_name, 'int' AS data_type, count(*) > count(technical_tickets) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 26::INTEGER AS position, 'cancellation_tickets' AS column_name, 'int' AS data_type, count(*) > count(cancellation_tickets) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 27::INTEGER AS position, 'paperless_billing' AS column_name, 'int' AS data_type, count(*) > count(paperless_billing) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 28::INTEGER AS position, 'auto_pay' AS column_name, 'int' AS data_type, count(*) > count(auto_pay) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 29::INTEGER AS position, 'subscription_type' AS column_name, 'string' AS data_type, count(*) > count(subscription_type) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 30::INTEGER AS position, 'province' AS column_name, 'string' AS data_type, count(*) > count(province) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'score_requests' AS table_name, 31::INTEGER AS position, 'payment_method' AS column_name, 'string' AS data_type, count(*) > count(payment_method) AS has_nulls, count(*)::BIGINT AS row_count FROM score_requests
UNION ALL
SELECT 'prediction_log' AS table_name, 1::INTEGER AS position, 'logged_at' AS column_name, 'timestamp' AS data_type, count(*) > count(logged_at) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 2::INTEGER AS position, 'ingested_at' AS column_name, 'timestamp' AS data_type, count(*) > count(ingested_at) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 3::INTEGER AS position, 'request_id' AS column_name, 'string' AS data_type, count(*) > count(request_id) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 4::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 5::INTEGER AS position, 'churn_probability' AS column_name, 'double' AS data_type, count(*) > count(churn_probability) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 6::INTEGER AS position, 'will_churn' AS column_name, 'boolean' AS data_type, count(*) > count(will_churn) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 7::INTEGER AS position, 'confidence' AS column_name, 'double' AS data_type, count(*) > count(confidence) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 8::INTEGER AS position, 'summary' AS column_name, 'string' AS data_type, count(*) > count(summary) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'prediction_log' AS table_name, 9::INTEGER AS position, 'model_version' AS column_name, 'string' AS data_type, count(*) > count(model_version) AS has_nulls, count(*)::BIGINT AS row_count FROM prediction_log
UNION ALL
SELECT 'feedback_log' AS table_name, 1::INTEGER AS position, 'logged_at' AS column_name, 'timestamp' AS data_type, count(*) > count(logged_at) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 2::INTEGER AS position, 'ingested_at' AS column_name, 'timestamp' AS data_type, count(*) > count(ingested_at) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 3::INTEGER AS position, 'customer_id' AS column_name, 'string' AS data_type, count(*) > count(customer_id) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 4::INTEGER AS position, 'predicted_churn' AS column_name, 'boolean' AS data_type, count(*) > count(predicted_churn) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 5::INTEGER AS position, 'actual_churn' AS column_name, 'boolean' AS data_type, count(*) > count(actual_churn) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 6::INTEGER AS position, 'feedback_type' AS column_name, 'string' AS data_type, count(*) > count(feedback_type) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 7::INTEGER AS position, 'confidence' AS column_name, 'double' AS data_type, count(*) > count(confidence) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 8::INTEGER AS position, 'rating' AS column_name, 'int' AS data_type, count(*) > count(rating) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'feedback_log' AS table_name, 9::INTEGER AS position, 'notes' AS column_name, 'string' AS data_type, count(*) > count(notes) AS has_nulls, count(*)::BIGINT AS row_count FROM feedback_log
UNION ALL
SELECT 'request_log' AS table_name, 1::INTEGER AS position, 'logged_at' AS column_name, 'timestamp' AS data_type, count(*) > count(logged_at) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 2::INTEGER AS position, 'ingested_at' AS column_name, 'timestamp' AS data_type, count(*) > count(ingested_at) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 3::INTEGER AS position, 'request_id' AS column_name, 'string' AS data_type, count(*) > count(request_id) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 4::INTEGER AS position, 'peer_ip' AS column_name, 'string' AS data_type, count(*) > count(peer_ip) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 5::INTEGER AS position, 'forwarded_for' AS column_name, 'string' AS data_type, count(*) > count(forwarded_for) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 6::INTEGER AS position, 'real_ip' AS column_name, 'string' AS data_type, count(*) > count(real_ip) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 7::INTEGER AS position, 'api_key' AS column_name, 'string' AS data_type, count(*) > count(api_key) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 8::INTEGER AS position, 'endpoint' AS column_name, 'string' AS data_type, count(*) > count(endpoint) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 9::INTEGER AS position, 'http_method' AS column_name, 'string' AS data_type, count(*) > count(http_method) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 10::INTEGER AS position, 'duration_ms' AS column_name, 'double' AS data_type, count(*) > count(duration_ms) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'request_log' AS table_name, 11::INTEGER AS position, 'status_code' AS column_name, 'int' AS data_type, count(*) > count(status_code) AS has_nulls, count(*)::BIGINT AS row_count FROM request_log
UNION ALL
SELECT 'api_keys' AS table_name, 1::INTEGER AS position, 'api_key' AS column_name, 'string' AS data_type, count(*) > count(api_key) AS has_nulls, count(*)::BIGINT AS row_count FROM api_keys
UNION ALL
SELECT 'api_keys' AS table_name, 2::INTEGER AS position, 'tier' AS column_name, 'string' AS data_type, count(*) > count(tier) AS has_nulls, count(*)::BIGINT AS row_count FROM api_keys
UNION ALL
SELECT 'api_keys' AS table_name, 3::INTEGER AS position, 'is_blocked' AS column_name, 'boolean' AS data_type, count(*) > count(is_blocked) AS has_nulls, count(*)::BIGINT AS row_count FROM api_keys
UNION ALL
SELECT 'api_keys' AS table_name, 4::INTEGER AS position, 'issued_at' AS column_name, 'timestamp' AS data_type, count(*) > count(issued_at) AS has_nulls, count(*)::BIGINT AS row_count FROM api_keys
UNION ALL
SELECT 'api_keys' AS table_name, 5::INTEGER AS position, 'label' AS column_name, 'string' AS data_type, count(*) > count(label) AS has_nulls, count(*)::BIGINT AS row_count FROM api_keys
