WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
ad AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ads),
cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
av AS (SELECT DISTINCT ad_id, CASE WHEN trim(advertiser) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(advertiser), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS advertiser, CASE WHEN trim(campaign_name) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(campaign_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS campaign_name, CASE WHEN trim(category) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS category, created_at FROM ad WHERE ad_id IS NOT NULL),
vol AS (SELECT cv.ad_id, count(*) AS total_clicks, count(DISTINCT ip_address) AS unique_ips FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY cv.ad_id),
volume AS (SELECT vol.ad_id, total_clicks, unique_ips, total_clicks::DOUBLE / unique_ips AS clicks_per_unique_ip, av.advertiser, av.category FROM vol LEFT JOIN av ON av.ad_id = vol.ad_id)
SELECT * FROM volume
