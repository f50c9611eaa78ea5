-- Request fields scaled to zero mean and unit population deviation.
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id,
       CASE WHEN monthly_charges IS NULL THEN NULL WHEN (SELECT stddev_pop(monthly_charges) FROM r) = 0 THEN 0.0 ELSE (monthly_charges - (SELECT avg(monthly_charges) FROM r)) / (SELECT stddev_pop(monthly_charges) FROM r) END::DOUBLE AS monthly_charges,
       CASE WHEN total_charges IS NULL THEN NULL WHEN (SELECT stddev_pop(total_charges) FROM r) = 0 THEN 0.0 ELSE (total_charges - (SELECT avg(total_charges) FROM r)) / (SELECT stddev_pop(total_charges) FROM r) END::DOUBLE AS total_charges,
       CASE WHEN total_amount IS NULL THEN NULL WHEN (SELECT stddev_pop(total_amount) FROM r) = 0 THEN 0.0 ELSE (total_amount - (SELECT avg(total_amount) FROM r)) / (SELECT stddev_pop(total_amount) FROM r) END::DOUBLE AS total_amount,
       CASE WHEN avg_amount IS NULL THEN NULL WHEN (SELECT stddev_pop(avg_amount) FROM r) = 0 THEN 0.0 ELSE (avg_amount - (SELECT avg(avg_amount) FROM r)) / (SELECT stddev_pop(avg_amount) FROM r) END::DOUBLE AS avg_amount,
       CASE WHEN std_amount IS NULL THEN NULL WHEN (SELECT stddev_pop(std_amount) FROM r) = 0 THEN 0.0 ELSE (std_amount - (SELECT avg(std_amount) FROM r)) / (SELECT stddev_pop(std_amount) FROM r) END::DOUBLE AS std_amount,
       CASE WHEN failure_rate IS NULL THEN NULL WHEN (SELECT stddev_pop(failure_rate) FROM r) = 0 THEN 0.0 ELSE (failure_rate - (SELECT avg(failure_rate) FROM r)) / (SELECT stddev_pop(failure_rate) FROM r) END::DOUBLE AS failure_rate,
       CASE WHEN avg_satisfaction IS NULL THEN NULL WHEN (SELECT stddev_pop(avg_satisfaction) FROM r) = 0 THEN 0.0 ELSE (avg_satisfaction - (SELECT avg(avg_satisfaction) FROM r)) / (SELECT stddev_pop(avg_satisfaction) FROM r) END::DOUBLE AS avg_satisfaction,
       CASE WHEN min_satisfaction IS NULL THEN NULL WHEN (SELECT stddev_pop(min_satisfaction) FROM r) = 0 THEN 0.0 ELSE (min_satisfaction - (SELECT avg(min_satisfaction) FROM r)) / (SELECT stddev_pop(min_satisfaction) FROM r) END::DOUBLE AS min_satisfaction,
       CASE WHEN avg_resolution_time IS NULL THEN NULL WHEN (SELECT stddev_pop(avg_resolution_time) FROM r) = 0 THEN 0.0 ELSE (avg_resolution_time - (SELECT avg(avg_resolution_time) FROM r)) / (SELECT stddev_pop(avg_resolution_time) FROM r) END::DOUBLE AS avg_resolution_time,
       CASE WHEN customer_value_score IS NULL THEN NULL WHEN (SELECT stddev_pop(customer_value_score) FROM r) = 0 THEN 0.0 ELSE (customer_value_score - (SELECT avg(customer_value_score) FROM r)) / (SELECT stddev_pop(customer_value_score) FROM r) END::DOUBLE AS customer_value_score,
       CASE WHEN risk_score IS NULL THEN NULL WHEN (SELECT stddev_pop(risk_score) FROM r) = 0 THEN 0.0 ELSE (risk_score - (SELECT avg(risk_score) FROM r)) / (SELECT stddev_pop(risk_score) FROM r) END::DOUBLE AS risk_score
FROM r
