-- Integer codes of plan, province and method in sorted level order.
WITH r AS (SELECT request_id, coalesce(subscription_type, 'Unknown') AS subscription_type,
                  coalesce(province, 'Unknown') AS province,
                  coalesce(payment_method, 'Unknown') AS payment_method
           FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id,
       (dense_rank() OVER (ORDER BY subscription_type COLLATE "binary") - 1)::INTEGER AS subscription_type_code,
       (dense_rank() OVER (ORDER BY province COLLATE "binary") - 1)::INTEGER AS province_code,
       (dense_rank() OVER (ORDER BY payment_method COLLATE "binary") - 1)::INTEGER AS payment_method_code
FROM r
