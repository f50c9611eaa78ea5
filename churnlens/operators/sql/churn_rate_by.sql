-- Customers, churners and churn rate by province and by plan (labeled customers).
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
j AS (SELECT c.province, c.subscription_type, l.is_churned FROM c JOIN l USING (customer_id))
SELECT 'province' AS dimension, province AS value, count(*)::BIGINT AS customers,
       count(*) FILTER (WHERE is_churned)::BIGINT AS churned,
       (count(*) FILTER (WHERE is_churned) / count(*))::DOUBLE AS churn_rate
FROM j GROUP BY province
UNION ALL
SELECT 'subscription_type', subscription_type, count(*)::BIGINT,
       count(*) FILTER (WHERE is_churned)::BIGINT,
       (count(*) FILTER (WHERE is_churned) / count(*))::DOUBLE
FROM j GROUP BY subscription_type
