WITH kept_ads AS (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1))
SELECT 'ads' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept, count(*) FILTER (WHERE reason = 'null_key') AS null_key, count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, count(*) FILTER (WHERE reason = 'orphan_ad_id') AS orphan_ad_id FROM (SELECT *, CASE WHEN ad_id IS NULL THEN 'null_key' WHEN ad_id IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1) THEN 'duplicate_key' END AS reason FROM ads)
UNION ALL SELECT 'raw_clicks' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept, count(*) FILTER (WHERE reason = 'null_key') AS null_key, count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, count(*) FILTER (WHERE reason = 'orphan_ad_id') AS orphan_ad_id FROM (SELECT *, CASE WHEN click_id IS NULL THEN 'null_key' WHEN click_id IN (SELECT click_id FROM raw_clicks WHERE click_id IS NOT NULL GROUP BY click_id HAVING count(*) > 1) THEN 'duplicate_key' WHEN ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM kept_ads) THEN 'orphan_ad_id' END AS reason FROM raw_clicks)
UNION ALL SELECT 'ad_performance' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept, count(*) FILTER (WHERE reason = 'null_key') AS null_key, count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, count(*) FILTER (WHERE reason = 'orphan_ad_id') AS orphan_ad_id FROM (SELECT *, CASE WHEN perf_id IS NULL THEN 'null_key' WHEN perf_id IN (SELECT perf_id FROM ad_performance WHERE perf_id IS NOT NULL GROUP BY perf_id HAVING count(*) > 1) THEN 'duplicate_key' WHEN ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM kept_ads) THEN 'orphan_ad_id' END AS reason FROM ad_performance)
UNION ALL SELECT 'ad_connections' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept, count(*) FILTER (WHERE reason = 'null_key') AS null_key, count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, count(*) FILTER (WHERE reason = 'orphan_ad_id') AS orphan_ad_id FROM (SELECT *, CASE WHEN conn_id IS NULL THEN 'null_key' WHEN conn_id IN (SELECT conn_id FROM ad_connections WHERE conn_id IS NOT NULL GROUP BY conn_id HAVING count(*) > 1) THEN 'duplicate_key' WHEN ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM kept_ads) THEN 'orphan_ad_id' END AS reason FROM ad_connections)
