-- Probability distribution per model version over ten bins, with the stability index against the first version.
WITH p AS (SELECT * FROM prediction_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
v AS (SELECT DISTINCT model_version FROM p),
g AS (SELECT model_version, unnest(range(1, 11)) AS bin FROM v),
c AS (SELECT model_version, least(floor(churn_probability * 10)::INTEGER + 1, 10) AS bin, count(*) AS n
      FROM p WHERE churn_probability IS NOT NULL GROUP BY 1, 2),
f AS (SELECT g.model_version, g.bin, coalesce(c.n, 0) AS n FROM g LEFT JOIN c USING (model_version, bin)),
s AS (SELECT *, n / sum(n) OVER (PARTITION BY model_version) AS share FROM f),
r AS (SELECT bin, share AS ref_share FROM s WHERE model_version = (SELECT min(model_version) FROM v)),
t AS (SELECT s.*, (greatest(share, 1e-4) - greatest(coalesce(ref_share, 0), 1e-4))
                 * ln(greatest(share, 1e-4) / greatest(coalesce(ref_share, 0), 1e-4)) AS term
      FROM s LEFT JOIN r USING (bin))
SELECT model_version, bin::INTEGER AS bin, ((bin - 1) / 10.0)::DOUBLE AS bin_start, (bin / 10.0)::DOUBLE AS bin_end,
       n::BIGINT AS predictions, share::DOUBLE AS share, sum(term) OVER (PARTITION BY model_version)::DOUBLE AS psi
FROM t
