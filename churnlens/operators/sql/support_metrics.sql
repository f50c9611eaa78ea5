-- Detailed per-customer support metrics over latest ticket snapshots.
WITH s AS (SELECT * FROM support_tickets
           QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT customer_id,
       count(*)::BIGINT AS total_support_tickets,
       count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_tickets,
       count(*) FILTER (WHERE status = 'Resolved')::BIGINT AS resolved_tickets,
       count(*) FILTER (WHERE issue_category = 'Billing')::BIGINT AS billing_tickets,
       count(*) FILTER (WHERE issue_category = 'Technical')::BIGINT AS technical_tickets,
       count(*) FILTER (WHERE issue_category = 'Cancellation')::BIGINT AS cancellation_tickets,
       count(*) FILTER (WHERE issue_category = 'Account')::BIGINT AS account_tickets,
       count(*) FILTER (WHERE priority = 'High')::BIGINT AS high_priority_tickets,
       count(*) FILTER (WHERE priority = 'Critical')::BIGINT AS critical_priority_tickets,
       avg(satisfaction_score)::DOUBLE AS avg_satisfaction_score,
       min(satisfaction_score)::INTEGER AS min_satisfaction_score,
       count(*) FILTER (WHERE satisfaction_score <= 2)::BIGINT AS low_satisfaction_tickets,
       avg(resolution_time_hours)::DOUBLE AS avg_resolution_time_hours,
       max(resolution_time_hours)::INTEGER AS max_resolution_time_hours,
       count(*) FILTER (WHERE escalated)::BIGINT AS escalated_tickets,
       (count(*) FILTER (WHERE escalated) / count(*))::DOUBLE AS escalation_rate,
       count(*) FILTER (WHERE created_date >= DATE '2023-12-02')::BIGINT AS tickets_last_30_days,
       count(*) FILTER (WHERE created_date >= DATE '2023-11-02')::BIGINT AS tickets_last_60_days,
       count(*) FILTER (WHERE created_date >= DATE '2023-10-03')::BIGINT AS tickets_last_90_days,
       count(DISTINCT channel)::BIGINT AS unique_channels_used,
       min(created_date) AS first_ticket_date,
       max(created_date) AS last_ticket_date
FROM s GROUP BY customer_id
