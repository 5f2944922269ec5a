WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks)
SELECT * FROM rc ORDER BY click_time DESC NULLS FIRST, click_id DESC LIMIT 5
