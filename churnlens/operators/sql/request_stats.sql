-- Request rate, share answered 200 and non-2xx rate per five minutes, per endpoint and ALL.
WITH r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
w AS (SELECT time_bucket(INTERVAL 5 MINUTE, logged_at, TIMESTAMPTZ '2024-01-01 00:00:00+00') AS window_start,
             endpoint, status_code FROM r),
g AS (SELECT window_start, endpoint, status_code FROM w
      UNION ALL SELECT window_start, 'ALL', status_code FROM w)
SELECT window_start, endpoint, count(*)::BIGINT AS requests, (count(*) / 300.0)::DOUBLE AS request_rate,
       (count(*) FILTER (WHERE status_code = 200) / count(*))::DOUBLE AS ok_share,
       (count(*) FILTER (WHERE status_code IS NOT NULL AND (status_code < 200 OR status_code > 299)) / 300.0)::DOUBLE AS non_2xx_rate
FROM g GROUP BY window_start, endpoint
