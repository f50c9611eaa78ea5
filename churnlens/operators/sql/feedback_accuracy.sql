-- Feedback volume by outcome and the share correct per hour.
WITH f AS (SELECT DISTINCT * FROM feedback_log),
o AS (SELECT time_bucket(INTERVAL 1 HOUR, logged_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS window_start,
             CASE WHEN predicted_churn IS NULL OR actual_churn IS NULL THEN NULL
                  WHEN predicted_churn = actual_churn THEN 'correct_prediction'
                  ELSE 'incorrect_prediction' END AS outcome FROM f)
SELECT window_start, count(*)::BIGINT AS feedback,
       count(*) FILTER (WHERE outcome = 'correct_prediction')::BIGINT AS correct,
       count(*) FILTER (WHERE outcome = 'incorrect_prediction')::BIGINT AS incorrect,
       (count(*) / 3600.0)::DOUBLE AS feedback_rate,
       CASE WHEN count(outcome) > 0 THEN count(*) FILTER (WHERE outcome = 'correct_prediction') / count(outcome) END::DOUBLE AS accuracy
FROM o GROUP BY 1
