WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
cc AS (SELECT click_id, ad_id, CASE WHEN regexp_replace(ip_address, '^\s+|\s+$', '', 'g') = '999.999.999.999' THEN NULL ELSE regexp_replace(ip_address, '^\s+|\s+$', '', 'g') END AS ip_address, CASE WHEN regexp_replace(device_type, '^\s+|\s+$', '', 'g') IS NULL OR regexp_replace(device_type, '^\s+|\s+$', '', 'g') = '' THEN NULL WHEN lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) LIKE '%mobile%' THEN 'Mobile' WHEN lower(regexp_replace(device_type, '^\s+|\s+$', '', 'g')) LIKE '%desk%' THEN 'Desktop' ELSE CASE WHEN regexp_replace(device_type, '^\s+|\s+$', '', 'g') IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(regexp_replace(device_type, '^\s+|\s+$', '', 'g'), '(\p{L}+|\P{L}+)', 1), lambda r: CASE WHEN regexp_matches(r, '^\p{L}') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END END AS device_type, click_time, referrer_url, user_agent, NULL::VARCHAR AS email FROM rc WHERE click_time IS NOT NULL)
SELECT * FROM cc
