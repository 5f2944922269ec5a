SELECT trim(lower(device_type)) AS device_type_clean, count(*) AS clicks FROM raw_clicks GROUP BY 1
