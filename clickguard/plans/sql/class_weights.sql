WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
dc AS (SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(*) AS clicks_day FROM rc WHERE ad_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2),
nr AS (SELECT dc.ad_id, dc.as_of_date, dc.clicks_day, p.perf_id, p.date, p.impressions, p.clicks AS perf_clicks, p.ctr, p.conversions,
  p.conversion_rate, p.bounce_rate, p.fraud,
  row_number() OVER (PARTITION BY dc.ad_id, dc.as_of_date ORDER BY abs(p.date - dc.as_of_date), p.date, p.perf_id) AS k
  FROM dc LEFT JOIN ad_performance p ON p.ad_id = dc.ad_id),
nearest AS (SELECT * EXCLUDE (k) FROM nr WHERE k = 1),
tr AS (SELECT n.ad_id, n.as_of_date, coalesce(n.clicks_day::DOUBLE, 0.0) AS clicks_day, coalesce(n.impressions::DOUBLE, 0.0) AS impressions,
  coalesce(n.perf_clicks::DOUBLE, 0.0) AS perf_clicks, coalesce(n.conversions::DOUBLE, 0.0) AS conversions, coalesce(n.ctr::DOUBLE, 0.0) AS ctr,
  coalesce(n.conversion_rate::DOUBLE, 0.0) AS conversion_rate, coalesce(n.bounce_rate::DOUBLE, 0.0) AS bounce_rate,
  coalesce(regexp_replace(lower(regexp_replace(a.category, '^\s+|\s+$', '', 'g')), '\s+', ' ', 'g'), 'unknown') AS category_norm,
  CASE WHEN n.fraud THEN 1 ELSE 0 END AS label
  FROM nearest n LEFT JOIN ads a ON a.ad_id = n.ad_id)
SELECT label, count(*) AS rows, (SELECT count(*) FROM tr)::DOUBLE / (2 * count(*)) AS weight FROM tr GROUP BY label
