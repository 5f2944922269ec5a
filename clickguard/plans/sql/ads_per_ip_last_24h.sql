WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks)
SELECT CAST(click_time AS DATE) AS as_of_date, ip_address, count(DISTINCT ad_id)::INTEGER AS uniq_ads_ip_24h FROM rc WHERE click_time >= TIMESTAMP '2026-03-31 00:00:00' AND ip_address IS NOT NULL GROUP BY 1, 2
