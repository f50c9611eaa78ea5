-- Mean score and scored-ticket count per stored category.
WITH s AS (SELECT * FROM support_tickets
           QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1)
SELECT issue_category, avg(satisfaction_score)::DOUBLE AS avg_satisfaction,
       count(*)::BIGINT AS scored_tickets
FROM s WHERE satisfaction_score IS NOT NULL GROUP BY issue_category
