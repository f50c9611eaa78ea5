-- Long one-hot indicators, the first level of each column (by code point) dropped.
WITH r AS (SELECT request_id, coalesce(subscription_type, 'Unknown') AS subscription_type,
                  coalesce(province, 'Unknown') AS province,
                  coalesce(payment_method, 'Unknown') AS payment_method
           FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
lv AS (
  SELECT 'subscription_type' AS col, subscription_type AS level FROM r
  UNION SELECT 'province', province FROM r
  UNION SELECT 'payment_method', payment_method FROM r),
kept AS (SELECT col, level FROM lv
         QUALIFY row_number() OVER (PARTITION BY col ORDER BY level COLLATE "binary") > 1)
SELECT r.request_id, kept.col || '_' || kept.level AS indicator,
       (CASE WHEN (kept.col = 'subscription_type' AND r.subscription_type = kept.level)
               OR (kept.col = 'province' AND r.province = kept.level)
               OR (kept.col = 'payment_method' AND r.payment_method = kept.level) THEN 1 ELSE 0 END)::INTEGER AS value
FROM r, kept
