-- Value, risk, consistency and support-dependency scores from request fields.
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id,
       CASE WHEN days_since_last_transaction IS NOT NULL THEN
       (0.4 * total_amount + 0.3 * total_transactions + 0.2 * account_age_days
        + CASE WHEN days_since_last_transaction > 0 THEN 0.1 * (365 - days_since_last_transaction) ELSE 0 END) END::DOUBLE AS value_score,
       CASE WHEN avg_satisfaction IS NOT NULL THEN
       (0.3 * failure_rate + 0.4 * cancellation_tickets + 0.2 * billing_tickets
        + CASE WHEN avg_satisfaction > 0 THEN 0.1 * (5 - avg_satisfaction) ELSE 0 END) END::DOUBLE AS risk_score,
       CASE WHEN 1 + std_amount <> 0 THEN 1.0 / (1 + std_amount) END::DOUBLE AS consistency_score,
       CASE WHEN account_age_days + 1 <> 0 THEN total_tickets::DOUBLE / (account_age_days + 1) END::DOUBLE AS support_dependency
FROM r
