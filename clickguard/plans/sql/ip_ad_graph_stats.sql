WITH e AS (SELECT DISTINCT 'ip:' || ip_address AS src, 'ad:' || ad_id AS dst FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL)
SELECT 'ip' AS kind, count(DISTINCT src) AS n FROM e UNION ALL SELECT 'ad', count(DISTINCT dst) FROM e
UNION ALL SELECT 'edge', count(*) FROM e
