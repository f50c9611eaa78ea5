-- Rows before, deleted and after when erasing the closed accounts from the four tables.
WITH ids AS (SELECT customer_id FROM customers
             QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1
                 AND account_status = 'Closed')
SELECT 'customers' AS table_name, count(*)::BIGINT AS rows_before,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids))::BIGINT AS rows_deleted,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids))::BIGINT AS rows_after FROM customers
UNION ALL SELECT 'account_transactions', count(*)::BIGINT,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids))::BIGINT FROM account_transactions
UNION ALL SELECT 'support_tickets', count(*)::BIGINT,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids))::BIGINT FROM support_tickets
UNION ALL SELECT 'churn_labels', count(*)::BIGINT,
       count(*) FILTER (WHERE customer_id IN (SELECT customer_id FROM ids))::BIGINT,
       count(*) FILTER (WHERE customer_id NOT IN (SELECT customer_id FROM ids))::BIGINT FROM churn_labels
