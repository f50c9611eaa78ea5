-- Mean monthly charges and ticket count for churned and retained customers.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
n AS (SELECT customer_id, count(*) AS tickets FROM s GROUP BY customer_id),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels)
SELECT l.is_churned, count(*)::BIGINT AS customers, avg(c.monthly_charges)::DOUBLE AS avg_monthly_charges,
       avg(coalesce(n.tickets, 0))::DOUBLE AS avg_total_tickets
FROM c JOIN l USING (customer_id) LEFT JOIN n USING (customer_id)
GROUP BY l.is_churned
