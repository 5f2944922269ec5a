WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
dc AS (SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(*) AS clicks_day FROM rc WHERE ad_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2)
SELECT * FROM dc
