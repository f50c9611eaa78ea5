-- Distribution of tickets per customer by label, for customers with tickets and a label.
WITH s AS (SELECT * FROM support_tickets
           QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
n AS (SELECT customer_id, count(*) AS ticket_count FROM s GROUP BY customer_id),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels)
SELECT l.is_churned, n.ticket_count::BIGINT AS ticket_count, count(*)::BIGINT AS customers
FROM n JOIN l USING (customer_id) GROUP BY 1, 2
