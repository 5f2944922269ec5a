SELECT ip_address, count(*) AS total_clicks, count(DISTINCT ad_id) AS ads_clicked FROM raw_clicks GROUP BY ip_address ORDER BY total_clicks DESC, ip_address ASC NULLS LAST LIMIT 10
