-- Per-customer counts and sums, each child table aggregated before the join.
WITH c AS (SELECT DISTINCT customer_id FROM customers),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
ta AS (SELECT customer_id, count(*) AS n, sum(amount) AS total, avg(amount) AS mean FROM t GROUP BY customer_id),
sa AS (SELECT customer_id, count(*) AS n FROM s GROUP BY customer_id),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels)
SELECT c.customer_id, coalesce(ta.n, 0)::BIGINT AS transaction_count,
       ta.total::DECIMAL(20,2) AS transaction_sum, ta.mean::DOUBLE AS transaction_avg,
       coalesce(sa.n, 0)::BIGINT AS ticket_count, l.is_churned
FROM c LEFT JOIN ta USING (customer_id) LEFT JOIN sa USING (customer_id) LEFT JOIN l USING (customer_id)
