-- Equal-width histograms of charges by churn status, completed amounts and resolution hours.
WITH c AS (SELECT * FROM customers
           QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY updated_at DESC NULLS LAST) = 1),
t AS (SELECT * FROM account_transactions QUALIFY row_number() OVER (PARTITION BY transaction_id) = 1),
s AS (SELECT * FROM support_tickets
      QUALIFY row_number() OVER (PARTITION BY ticket_id ORDER BY updated_at DESC NULLS LAST) = 1),
l AS (SELECT DISTINCT customer_id, is_churned FROM churn_labels),
vals AS (
  SELECT 'monthly_charges' AS chart, CASE WHEN l.is_churned THEN 'churned' ELSE 'retained' END AS "group",
         c.monthly_charges::DOUBLE AS v, 30 AS bins FROM c JOIN l USING (customer_id)
  UNION ALL SELECT 'completed_amount', 'all', amount::DOUBLE, 50 FROM t WHERE status = 'Completed'
  UNION ALL SELECT 'resolution_hours', 'all', resolution_time_hours::DOUBLE, 30 FROM s),
nn AS (SELECT * FROM vals WHERE v IS NOT NULL),
r AS (SELECT chart, "group", any_value(bins) AS bins,
             CASE WHEN min(v) = max(v) THEN min(v) - 0.5 ELSE min(v) END AS lo,
             CASE WHEN min(v) = max(v) THEN max(v) + 0.5 ELSE max(v) END AS hi
      FROM nn GROUP BY chart, "group"),
k AS (SELECT nn.chart, nn."group", least(floor((v - lo) / ((hi - lo) / r.bins))::INTEGER + 1, r.bins) AS bin
      FROM nn JOIN r USING (chart, "group")),
grid AS (SELECT chart, "group", lo, hi, bins, unnest(range(1, bins + 1)) AS bin FROM r)
SELECT grid.chart, grid."group", grid.bin::INTEGER AS bin,
       (lo + (grid.bin - 1) * ((hi - lo) / bins))::DOUBLE AS bin_start,
       (lo + grid.bin * ((hi - lo) / bins))::DOUBLE AS bin_end,
       count(k.bin)::BIGINT AS count
FROM grid LEFT JOIN k USING (chart, "group", bin)
GROUP BY grid.chart, grid."group", grid.bin, lo, hi, bins
