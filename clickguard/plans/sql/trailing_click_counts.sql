WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
tc AS (SELECT click_id, ad_id, ip_address, click_time, device_type, referrer_url,
  count(*) OVER (PARTITION BY ad_id, ip_address ORDER BY click_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS cnt_5min
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL)
SELECT click_id, ad_id, ip_address, click_time, cnt_5min FROM tc
