-- Per-customer ticket totals over the latest snapshot of each ticket.
WITH s AS (SELECT * FROM support_tickets
           QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT customer_id,
       count(*)::BIGINT AS total_tickets,
       count(*) FILTER (WHERE status = 'Open')::BIGINT AS open_tickets,
       count(*) FILTER (WHERE issue_category = 'Billing')::BIGINT AS billing_tickets,
       count(*) FILTER (WHERE issue_category = 'Technical')::BIGINT AS technical_tickets,
       count(*) FILTER (WHERE issue_category = 'Cancellation')::BIGINT AS cancellation_tickets,
       avg(satisfaction_score)::DOUBLE AS avg_satisfaction_score,
       avg(resolution_time_hours)::DOUBLE AS avg_resolution_time,
       count(*) FILTER (WHERE escalated)::BIGINT AS escalated_tickets,
       max(created_date) AS last_ticket_date
FROM s GROUP BY customer_id
