WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
tc AS (SELECT click_id, ad_id, ip_address, click_time, device_type, referrer_url,
  count(*) OVER (PARTITION BY ad_id, ip_address ORDER BY click_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS cnt_5min
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL),
ds AS (SELECT CAST(click_time AS DATE) AS as_of_date, ad_id, ip_address, count(*)::INTEGER AS clicks_day,
  count(DISTINCT device_type)::INTEGER AS uniq_devices_day, count(DISTINCT referrer_url)::INTEGER AS uniq_referrers_day,
  max(cnt_5min)::INTEGER AS burst_max_5min, sum(CASE WHEN hour(click_time) <= 5 THEN 1 ELSE 0 END) AS night
  FROM tc GROUP BY 1, 2, 3)
SELECT * EXCLUDE (night) FROM ds
