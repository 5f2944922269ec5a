WITH hubs AS (SELECT 'ip' AS hub_kind, ip::VARCHAR AS hub_value, count(DISTINCT user_id) AS members, count(*) AS rows FROM enriched_clicks
  WHERE ip IS NOT NULL AND user_id IS NOT NULL GROUP BY ip HAVING count(DISTINCT user_id) >= 20
UNION ALL SELECT 'fingerprint', device_fingerprint, count(DISTINCT user_id), count(*) FROM enriched_clicks
  WHERE device_fingerprint IS NOT NULL AND user_id IS NOT NULL GROUP BY device_fingerprint HAVING count(DISTINCT user_id) >= 10
UNION ALL SELECT 'email', email, count(DISTINCT device_fingerprint), count(*) FROM enriched_clicks
  WHERE email IS NOT NULL AND device_fingerprint IS NOT NULL GROUP BY email HAVING count(DISTINCT device_fingerprint) >= 3),
hops AS (WITH r AS (SELECT email, upper(trim(country)) AS country, TRY_STRPTIME(click_time, '%Y-%m-%d %H:%M:%S') AS t FROM enriched_clicks),
k AS (SELECT * FROM r WHERE email IS NOT NULL AND country IS NOT NULL AND t IS NOT NULL),
l AS (SELECT *, lag(t) OVER w AS pt, lag(country) OVER w AS pc FROM k WINDOW w AS (PARTITION BY email ORDER BY t, country)),
h AS (SELECT email, count(*) AS hops, min(t) AS first_hop_time FROM l WHERE pt IS NOT NULL AND pc <> country AND epoch_us(t) - epoch_us(pt) <= 3600000000 GROUP BY email)
SELECT h.email, h.hops, h.first_hop_time, (SELECT count(DISTINCT country) FROM k WHERE k.email = h.email) AS countries FROM h),
aliases AS (WITH e AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS s FROM enriched_clicks UNION ALL SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM ad_connections),
p AS (SELECT s, string_split(s, '@') AS parts FROM e WHERE s IS NOT NULL),
c AS (SELECT s, regexp_replace(regexp_replace(parts[1], '\+.*$', ''), '[._]', '', 'g') || '@' || parts[2] AS canonical FROM p
  WHERE len(parts) = 2 AND length(parts[1]) > 0 AND length(parts[2]) > 0)
SELECT canonical, count(DISTINCT s) AS variants, count(*) AS rows FROM c GROUP BY canonical HAVING count(DISTINCT s) >= 2),
e AS (SELECT coalesce(is_synthetic_fraud, false) AS fraud, fraud_cluster_id AS ring,
  coalesce(CAST(ip AS VARCHAR) IN (SELECT hub_value FROM hubs WHERE hub_kind = 'ip'), false) AS ip_hub,
  coalesce(device_fingerprint IN (SELECT hub_value FROM hubs WHERE hub_kind = 'fingerprint'), false) AS fingerprint_hub,
  coalesce(email IN (SELECT hub_value FROM hubs WHERE hub_kind = 'email'), false) AS email_hub,
  coalesce(email IN (SELECT email FROM hops), false) AS country_hop,
  coalesce(len(parts) = 2 AND regexp_replace(regexp_replace(parts[1], '\+.*$', ''), '[._]', '', 'g') || '@' || parts[2] IN (SELECT canonical FROM aliases), false) AS email_alias
  FROM (SELECT *, string_split(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '@') AS parts FROM enriched_clicks)),
f AS (SELECT *, ip_hub OR fingerprint_hub OR email_hub OR country_hop OR email_alias AS any_hit FROM e),
d AS (SELECT unnest(['ip_hub', 'fingerprint_hub', 'email_hub', 'country_hop', 'email_alias', 'any']) AS detector,
  unnest([ip_hub, fingerprint_hub, email_hub, country_hop, email_alias, any_hit]) AS hit, fraud, ring FROM f)
SELECT detector, count(*) FILTER (hit) AS flagged_rows, count(*) FILTER (hit AND fraud) AS fraud_rows,
  count(*) FILTER (hit AND fraud) / nullif(count(*) FILTER (hit), 0) AS precision,
  count(*) FILTER (hit AND fraud) / nullif(count(*) FILTER (fraud), 0) AS recall,
  count(DISTINCT ring) FILTER (hit AND ring > 0) AS rings_found
FROM d GROUP BY detector
