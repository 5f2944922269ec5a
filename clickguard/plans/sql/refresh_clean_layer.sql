WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections),
ad AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ads),
cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
av AS (SELECT DISTINCT ad_id, CASE WHEN trim(advertiser) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(advertiser), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS advertiser, CASE WHEN trim(campaign_name) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(campaign_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS campaign_name, CASE WHEN trim(category) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS category, created_at FROM ad WHERE ad_id IS NOT NULL),
cnv AS (SELECT ad_id, ip_address, connection_datetime, CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(email) END AS email FROM cn)
SELECT 'clean_ads' AS table_name, count(*) AS row_count FROM av
UNION ALL SELECT 'clean_clicks', count(*) FROM cv
UNION ALL SELECT 'clean_performance', count(*) FROM ad_performance WHERE impressions >= 0 AND clicks >= 0
UNION ALL SELECT 'clean_connections', count(*) FROM cnv
