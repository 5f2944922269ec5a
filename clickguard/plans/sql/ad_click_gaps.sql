WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
gp AS (SELECT ad_id, (epoch_us(click_time) - epoch_us(lag(click_time) OVER (PARTITION BY ad_id ORDER BY click_time))) / 1000000.0 AS gap FROM cv WHERE ad_id IS NOT NULL),
gaps AS (SELECT ad_id, avg(gap) AS avg_time_between_clicks, median(gap) AS median_time_between_clicks FROM gp WHERE gap IS NOT NULL GROUP BY ad_id)
SELECT * FROM gaps
