-- Customers to contact: high logged probability, high charges or a heavy support month.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
p AS (SELECT customer_id, churn_probability FROM prediction_log
      QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY logged_at DESC, request_id DESC) = 1),
m AS (SELECT customer_id, max(n) AS top_month FROM
        (SELECT customer_id, date_trunc('month', created_date) AS mo, count(*) AS n FROM s GROUP BY 1, 2)
      GROUP BY 1),
f AS (
  SELECT c.customer_id, p.churn_probability,
         coalesce(p.churn_probability > 0.4, false) AS high_risk,
         coalesce(c.monthly_charges > 100, false) AS high_value,
         coalesce(m.top_month > 3, false) AS heavy_support
  FROM c LEFT JOIN p USING (customer_id) LEFT JOIN m USING (customer_id))
SELECT * FROM f WHERE high_risk OR high_value OR heavy_support
