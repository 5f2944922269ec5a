WITH k AS (SELECT * FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL),
ips AS (SELECT ip_address FROM k GROUP BY ip_address ORDER BY min(click_id), ip_address LIMIT 20),
ads_ AS (SELECT ad_id FROM k GROUP BY ad_id ORDER BY min(click_id), ad_id LIMIT 10)
SELECT DISTINCT ip_address, ad_id FROM k WHERE ip_address IN (SELECT * FROM ips) AND ad_id IN (SELECT * FROM ads_)
