-- Client address and the key's tier and block flag as of each request.
WITH r AS (SELECT * FROM request_log QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
k AS (
  SELECT r.request_id, a.tier, a.is_blocked
  FROM r JOIN api_keys a ON a.api_key = r.api_key AND a.issued_at <= r.logged_at
  QUALIFY row_number() OVER (PARTITION BY r.request_id ORDER BY a.issued_at DESC) = 1)
SELECT r.request_id, r.logged_at,
       CASE WHEN forwarded_for IS NOT NULL AND forwarded_for <> '' THEN trim(split_part(forwarded_for, ',', 1))
            WHEN real_ip IS NOT NULL AND real_ip <> '' THEN real_ip
            WHEN peer_ip IS NOT NULL THEN peer_ip ELSE 'unknown' END AS client_id,
       coalesce(k.tier, 'free') AS tier, coalesce(k.is_blocked, false) AS blocked
FROM r LEFT JOIN k USING (request_id)
