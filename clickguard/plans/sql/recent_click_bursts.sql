WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks)
SELECT ad_id, ip_address, count(*) AS clicks_in_minute FROM rc WHERE click_time >= TIMESTAMP '2026-03-31 23:59:00' GROUP BY ALL
