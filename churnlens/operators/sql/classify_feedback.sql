-- Outcome from the outcomes, and whether the submitted type disagrees.
WITH f AS (SELECT DISTINCT * FROM feedback_log),
o AS (SELECT *, CASE WHEN predicted_churn IS NULL OR actual_churn IS NULL THEN NULL
                     WHEN predicted_churn = actual_churn THEN 'correct_prediction'
                     ELSE 'incorrect_prediction' END AS outcome FROM f)
SELECT logged_at, customer_id, predicted_churn, actual_churn, feedback_type, outcome,
       coalesce(feedback_type IN ('correct_prediction', 'incorrect_prediction')
                AND outcome IS NOT NULL AND feedback_type <> outcome, false) AS type_disagrees
FROM o
