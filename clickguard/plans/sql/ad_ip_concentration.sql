WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}')),
pr AS (SELECT ad_id, ip_address, count(*) AS n FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY ALL)
SELECT ad_id, sum(n)::BIGINT AS clicks, count(*) AS unique_ips, max(n)::DOUBLE / sum(n) AS top_ip_share,
  sum(n * n)::DOUBLE / (sum(n) * sum(n)) AS ip_herfindahl FROM pr GROUP BY ad_id
