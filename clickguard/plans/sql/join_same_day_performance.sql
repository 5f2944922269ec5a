WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
dc AS (SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(*) AS clicks_day FROM rc WHERE ad_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2)
SELECT dc.ad_id, dc.as_of_date, dc.clicks_day, p.perf_id, p.impressions, p.clicks AS perf_clicks, p.ctr, p.conversions,
  p.conversion_rate, p.bounce_rate, p.fraud FROM dc LEFT JOIN ad_performance p ON p.ad_id = dc.ad_id AND p.date = dc.as_of_date
