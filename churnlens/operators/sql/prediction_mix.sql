-- Prediction volume, rate and churn share per hour and model version.
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
w AS (SELECT time_bucket(INTERVAL 1 HOUR, logged_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS window_start, * FROM p)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, model_version,
       count(*)::BIGINT AS predictions, (count(*) / 3600.0)::DOUBLE AS rate,
       count(*) FILTER (WHERE will_churn)::BIGINT AS churn_predictions,
       (count(*) FILTER (WHERE will_churn) / count(*))::DOUBLE AS churn_share
FROM w GROUP BY window_start, model_version
