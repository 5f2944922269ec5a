SELECT 'ads' AS table_name, count(*) AS row_count, min(created_at AT TIME ZONE 'UTC') AS min_time, max(created_at AT TIME ZONE 'UTC') AS max_time, 'ok' AS status FROM ads
UNION ALL SELECT 'raw_clicks', count(*), min(click_time AT TIME ZONE 'UTC'), max(click_time AT TIME ZONE 'UTC'), 'ok' FROM raw_clicks
UNION ALL SELECT 'ad_connections', count(*), min(connection_datetime AT TIME ZONE 'UTC'), max(connection_datetime AT TIME ZONE 'UTC'), 'ok' FROM ad_connections
UNION ALL SELECT 'ad_performance', count(*), min(date)::TIMESTAMP, max(date)::TIMESTAMP, 'ok' FROM ad_performance
