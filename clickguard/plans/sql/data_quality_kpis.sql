WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
st AS (SELECT click_id, ad_id, CASE WHEN (regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(ip_address, '.'), lambda g: coalesce(TRY_CAST(g AS INTEGER) <= 255, false)))) THEN ip_address END AS ip_inet,
  nullif(trim(lower(device_type)), '') AS device_type_norm, click_time AS click_ts,
  coalesce(lower(regexp_extract(referrer_url, '^(?:https?://)?(?:www\.)?([^/:?#]+)', 1)), '') AS ref_domain,
  referrer_url, user_agent,
  click_time > TIMESTAMP '2026-04-02 00:00:00' AS future_time,
  click_time < TIMESTAMP '2016-04-01 00:00:00' AS ancient_time,
  regexp_matches(user_agent, '(?i)(bot|spider|crawler|curl|wget)') AS bot_ua,
  (device_type IS NULL OR trim(device_type) = '') AS missing_device,
  CASE WHEN ip_address IS NULL THEN NULL ELSE NOT (regexp_full_match(ip_address, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') AND list_bool_and(list_transform(string_split(ip_address, '.'), lambda g: coalesce(TRY_CAST(g AS INTEGER) <= 255, false)))) END AS invalid_ip
  FROM rc WHERE click_time IS NOT NULL),
dd AS (SELECT * EXCLUDE (r), 1 AS rn FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, ip_inet, date_trunc('second', click_ts)
  ORDER BY click_ts, ref_domain, click_id) AS r FROM st) WHERE r = 1)
SELECT count(*) AS total, count_if(invalid_ip) AS invalid_ip, count_if(missing_device) AS missing_device,
  count_if(future_time) AS future_time, count_if(ancient_time) AS ancient_time, count_if(bot_ua) AS bot_ua, count(*) AS n_clean,
  (SELECT count(*) FROM dd) AS n_dedup, count(*) - (SELECT count(*) FROM dd) AS removed_duplicates FROM st
