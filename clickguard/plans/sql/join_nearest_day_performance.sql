WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
dc AS (SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(*) AS clicks_day FROM rc WHERE ad_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2),
nr AS (SELECT dc.ad_id, dc.as_of_date, dc.clicks_day, p.perf_id, p.date, p.impressions, p.clicks AS perf_clicks, p.ctr, p.conversions,
  p.conversion_rate, p.bounce_rate, p.fraud,
  row_number() OVER (PARTITION BY dc.ad_id, dc.as_of_date ORDER BY abs(p.date - dc.as_of_date), p.date, p.perf_id) AS k
  FROM dc LEFT JOIN ad_performance p ON p.ad_id = dc.ad_id),
nearest AS (SELECT * EXCLUDE (k) FROM nr WHERE k = 1)
SELECT * FROM nearest
