-- Value tier by monthly charges (latest customer row).
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT customer_id, monthly_charges,
       CASE WHEN monthly_charges > 100 THEN 'High Value'
            WHEN monthly_charges > 50 THEN 'Medium Value'
            ELSE 'Standard Value' END AS value_tier
FROM c
