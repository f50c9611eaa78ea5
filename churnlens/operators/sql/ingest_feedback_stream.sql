-- Distinct feedback rows with outcome, validity and sorted failing fields.
WITH f AS (SELECT DISTINCT * FROM feedback_log),
e AS (SELECT *, list_sort(list_filter([
        CASE WHEN predicted_churn IS NULL THEN 'predicted_churn' END,
        CASE WHEN actual_churn IS NULL THEN 'actual_churn' END,
        CASE WHEN confidence < 0 OR confidence > 1 THEN 'confidence' END,
        CASE WHEN feedback_type IS NULL OR feedback_type NOT IN ('correct_prediction', 'incorrect_prediction',
             'model_improvement', 'data_quality') THEN 'feedback_type' END,
        CASE WHEN rating < 1 OR rating > 5 THEN 'rating' END,
        CASE WHEN length(notes) > 1000 THEN 'notes' END], lambda x: x IS NOT NULL)) AS errors
      FROM f)
SELECT logged_at, customer_id, predicted_churn, actual_churn, feedback_type,
       CASE WHEN predicted_churn IS NULL OR actual_churn IS NULL THEN NULL
            WHEN predicted_churn = actual_churn THEN 'correct_prediction' ELSE 'incorrect_prediction' END AS outcome,
       len(errors) = 0 AS valid, errors
FROM e
