WITH ad AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ads),
av AS (SELECT DISTINCT ad_id, CASE WHEN trim(advertiser) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(advertiser), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS advertiser, CASE WHEN trim(campaign_name) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(campaign_name), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS campaign_name, CASE WHEN trim(category) IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all(trim(category), '([\p{L}\p{N}]+|[^\p{L}\p{N}]+)', 1), lambda r: CASE WHEN regexp_matches(r, '^[\p{L}\p{N}]') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END AS category, created_at FROM ad WHERE ad_id IS NOT NULL)
SELECT * FROM av
