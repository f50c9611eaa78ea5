-- Rows read, written and dropped as repeats per service log.
SELECT 'prediction_log' AS log_name, count(*)::BIGINT AS rows_read,
       count(DISTINCT request_id)::BIGINT AS rows_written,
       (count(*) - count(DISTINCT request_id))::BIGINT AS duplicates_dropped FROM prediction_log
UNION ALL
SELECT 'request_log', count(*)::BIGINT, count(DISTINCT request_id)::BIGINT,
       (count(*) - count(DISTINCT request_id))::BIGINT FROM request_log
UNION ALL
SELECT 'feedback_log', (SELECT count(*) FROM feedback_log)::BIGINT, count(*)::BIGINT,
       ((SELECT count(*) FROM feedback_log) - count(*))::BIGINT FROM (SELECT DISTINCT * FROM feedback_log)
