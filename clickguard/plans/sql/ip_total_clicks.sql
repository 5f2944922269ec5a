SELECT ip_address, count(*) AS total_clicks FROM raw_clicks GROUP BY ip_address
