WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
ad AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ads),
cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections),
cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
av AS (SELECT DISTINCT ad_id, CASE WHEN trim(advertiser) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(advertiser), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS advertiser, CASE WHEN trim(campaign_name) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(campaign_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS campaign_name, CASE WHEN trim(category) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS category, created_at FROM ad WHERE ad_id IS NOT NULL),
cnv AS (SELECT ad_id, ip_address, connection_datetime, CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(email) END AS email FROM cn),
vol AS (SELECT cv.ad_id, count(*) AS total_clicks, count(DISTINCT ip_address) AS unique_ips FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY cv.ad_id),
volume AS (SELECT vol.ad_id, total_clicks, unique_ips, total_clicks::DOUBLE / unique_ips AS clicks_per_unique_ip, av.advertiser, av.category FROM vol LEFT JOIN av ON av.ad_id = vol.ad_id),
pairs AS (SELECT ad_id, ip_address, count(*) AS n FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY ALL),
susp AS (SELECT ad_id, sum(CASE WHEN n > 10 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS ratio_suspicious_ips FROM pairs GROUP BY ad_id),
temp AS (SELECT ad_id, avg(CASE WHEN instr(email, '@') > 0 AND substr(email, instr(email, '@') + 1) IN ('mailinator.com', 'tempmail.com', '10minutemail.com') THEN 1.0 ELSE 0.0 END) AS ratio_temp_emails FROM cnv WHERE ad_id IS NOT NULL GROUP BY ad_id),
cp AS (SELECT DISTINCT ad_id, ip_address FROM cnv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL),
ipads AS (SELECT ip_address, count(*) AS a FROM cp GROUP BY ip_address),
farm AS (SELECT cp.ad_id, max(a) AS max_ads_per_ip FROM cp JOIN ipads USING (ip_address) GROUP BY cp.ad_id),
shares AS (SELECT ad_id, avg(CASE WHEN device_type IS NULL OR regexp_replace(device_type, '^\s+|\s+$', '', 'g') = '' THEN 1.0 ELSE 0.0 END) AS ratio_invalid_devices,
  avg(CASE WHEN ip_address = '255.255.255.255' THEN 1.0 ELSE 0.0 END) AS ratio_broadcast_ips FROM cv WHERE ad_id IS NOT NULL GROUP BY ad_id)
SELECT ad_id, ratio_broadcast_ips FROM shares
