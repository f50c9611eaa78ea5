-- Null request fields replaced by the column's interpolated median.
WITH r AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1)
SELECT request_id,
       coalesce(monthly_charges, (SELECT median(monthly_charges) FROM r))::DOUBLE AS monthly_charges,
       coalesce(total_charges, (SELECT median(total_charges) FROM r))::DOUBLE AS total_charges,
       coalesce(total_amount, (SELECT median(total_amount) FROM r))::DOUBLE AS total_amount,
       coalesce(avg_amount, (SELECT median(avg_amount) FROM r))::DOUBLE AS avg_amount,
       coalesce(std_amount, (SELECT median(std_amount) FROM r))::DOUBLE AS std_amount,
       coalesce(failure_rate, (SELECT median(failure_rate) FROM r))::DOUBLE AS failure_rate,
       coalesce(avg_satisfaction, (SELECT median(avg_satisfaction) FROM r))::DOUBLE AS avg_satisfaction,
       coalesce(min_satisfaction, (SELECT median(min_satisfaction) FROM r))::DOUBLE AS min_satisfaction,
       coalesce(avg_resolution_time, (SELECT median(avg_resolution_time) FROM r))::DOUBLE AS avg_resolution_time,
       coalesce(customer_value_score, (SELECT median(customer_value_score) FROM r))::DOUBLE AS customer_value_score,
       coalesce(risk_score, (SELECT median(risk_score) FROM r))::DOUBLE AS risk_score
FROM r
