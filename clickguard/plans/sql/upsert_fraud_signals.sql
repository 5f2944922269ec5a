WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
tc AS (SELECT click_id, ad_id, ip_address, click_time, device_type, referrer_url,
  count(*) OVER (PARTITION BY ad_id, ip_address ORDER BY click_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS cnt_5min
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL),
ds AS (SELECT CAST(click_time AS DATE) AS as_of_date, ad_id, ip_address, count(*)::INTEGER AS clicks_day,
  count(DISTINCT device_type)::INTEGER AS uniq_devices_day, count(DISTINCT referrer_url)::INTEGER AS uniq_referrers_day,
  max(cnt_5min)::INTEGER AS burst_max_5min, sum(CASE WHEN hour(click_time) <= 5 THEN 1 ELSE 0 END) AS night
  FROM tc GROUP BY 1, 2, 3),
a24 AS (SELECT CAST(click_time AS DATE) AS as_of_date, ip_address, count(DISTINCT ad_id)::INTEGER AS u FROM rc WHERE click_time >= TIMESTAMP '2026-03-31 00:00:00' AND ip_address IS NOT NULL GROUP BY 1, 2),
p7 AS (SELECT ad_id, sum((ctr * 10000)::BIGINT) AS cs, count(ctr) AS ck, sum((conversion_rate * 10000)::BIGINT) AS vs, count(conversion_rate) AS vk FROM ad_performance WHERE date >= DATE '2026-03-25' AND ad_id IS NOT NULL GROUP BY ad_id),
nw AS (SELECT ds.as_of_date, ds.ad_id, ds.ip_address, clicks_day, uniq_devices_day, uniq_referrers_day, burst_max_5min,
  coalesce(a24.u, 1)::INTEGER AS uniq_ads_ip_24h,
  coalesce((CASE WHEN ((ck * 10000)::HUGEINT) = 0 OR ((ck * 10000)::HUGEINT) IS NULL OR ((cs)::HUGEINT * 10000) IS NULL THEN NULL ELSE (sign(((cs)::HUGEINT * 10000)) * sign(((ck * 10000)::HUGEINT)) * ((2 * abs(((cs)::HUGEINT * 10000)) + abs(((ck * 10000)::HUGEINT))) // (2 * abs(((ck * 10000)::HUGEINT)))))::DOUBLE / 10000 END), 0)::DECIMAL(6,4) AS ctr_7d,
  coalesce((CASE WHEN ((vk * 10000)::HUGEINT) = 0 OR ((vk * 10000)::HUGEINT) IS NULL OR ((vs)::HUGEINT * 10000) IS NULL THEN NULL ELSE (sign(((vs)::HUGEINT * 10000)) * sign(((vk * 10000)::HUGEINT)) * ((2 * abs(((vs)::HUGEINT * 10000)) + abs(((vk * 10000)::HUGEINT))) // (2 * abs(((vk * 10000)::HUGEINT)))))::DOUBLE / 10000 END), 0)::DECIMAL(6,4) AS conv_rate_7d,
  (CASE WHEN ((clicks_day)::HUGEINT) = 0 OR ((clicks_day)::HUGEINT) IS NULL OR ((night)::HUGEINT * 10000) IS NULL THEN NULL ELSE (sign(((night)::HUGEINT * 10000)) * sign(((clicks_day)::HUGEINT)) * ((2 * abs(((night)::HUGEINT * 10000)) + abs(((clicks_day)::HUGEINT))) // (2 * abs(((clicks_day)::HUGEINT)))))::DOUBLE / 10000 END)::DECIMAL(6,4) AS night_click_rate,
  ds.ip_address = '255.255.255.255' AS invalid_ip_flag, uniq_devices_day = 0 AS missing_device_flag,
  coalesce(2 * cs > ck * 10000, false) AS suspicious_ctr_flag
  FROM ds LEFT JOIN a24 ON a24.as_of_date = ds.as_of_date AND a24.ip_address = ds.ip_address LEFT JOIN p7 ON p7.ad_id = ds.ad_id)
SELECT * FROM nw UNION ALL
SELECT DISTINCT * FROM prior_signals ps WHERE NOT EXISTS (SELECT 1 FROM nw WHERE nw.as_of_date = ps.as_of_date AND nw.ad_id = ps.ad_id AND nw.ip_address = ps.ip_address)
