-- One-row summary: distinct entity counts, churners, rate, mean and max charges.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT (SELECT count(DISTINCT customer_id) FROM customers)::BIGINT AS customers,
       (SELECT count(DISTINCT transaction_id) FROM account_transactions)::BIGINT AS transactions,
       (SELECT count(DISTINCT ticket_id) FROM support_tickets)::BIGINT AS tickets,
       (SELECT count(DISTINCT customer_id) FROM churn_labels)::BIGINT AS labels,
       (SELECT count(DISTINCT customer_id) FILTER (WHERE is_churned) FROM churn_labels)::BIGINT AS churned,
       ((SELECT count(DISTINCT customer_id) FILTER (WHERE is_churned) FROM churn_labels)
        / (SELECT count(DISTINCT customer_id) FROM churn_labels))::DOUBLE AS churn_rate,
       (SELECT avg(monthly_charges) FROM c)::DOUBLE AS avg_monthly_charges,
       (SELECT max(total_charges) FROM c) AS max_total_charges
