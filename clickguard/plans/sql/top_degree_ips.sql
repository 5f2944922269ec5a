WITH e AS (SELECT DISTINCT 'ip:' || ip_address AS src, 'ad:' || ad_id AS dst FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL)
SELECT substr(src, 4) AS ip_address, count(*) AS connections FROM e GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10
