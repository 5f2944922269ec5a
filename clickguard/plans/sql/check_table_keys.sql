SELECT 'ads' AS table_name, (SELECT count(*) FROM ads WHERE ad_id IS NULL) AS null_keys, (SELECT count(*) FROM ads WHERE ad_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT ad_id FROM ads WHERE ad_id IS NOT NULL)) AS duplicate_keys, 0::BIGINT AS orphan_ad_ids
UNION ALL SELECT 'raw_clicks' AS table_name, (SELECT count(*) FROM raw_clicks WHERE click_id IS NULL) AS null_keys, (SELECT count(*) FROM raw_clicks WHERE click_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT click_id FROM raw_clicks WHERE click_id IS NOT NULL)) AS duplicate_keys, (SELECT count(*) FROM raw_clicks WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL))::BIGINT AS orphan_ad_ids
UNION ALL SELECT 'ad_performance' AS table_name, (SELECT count(*) FROM ad_performance WHERE perf_id IS NULL) AS null_keys, (SELECT count(*) FROM ad_performance WHERE perf_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT perf_id FROM ad_performance WHERE perf_id IS NOT NULL)) AS duplicate_keys, (SELECT count(*) FROM ad_performance WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL))::BIGINT AS orphan_ad_ids
UNION ALL SELECT 'ad_connections' AS table_name, (SELECT count(*) FROM ad_connections WHERE conn_id IS NULL) AS null_keys, (SELECT count(*) FROM ad_connections WHERE conn_id IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT conn_id FROM ad_connections WHERE conn_id IS NOT NULL)) AS duplicate_keys, (SELECT count(*) FROM ad_connections WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL))::BIGINT AS orphan_ad_ids
UNION ALL SELECT 'prior_signals' AS table_name, (SELECT count(*) FROM prior_signals WHERE as_of_date IS NULL OR ad_id IS NULL OR ip_address IS NULL) AS null_keys, (SELECT count(*) FROM prior_signals WHERE as_of_date IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL) - (SELECT count(*) FROM (SELECT DISTINCT as_of_date, ad_id, ip_address FROM prior_signals WHERE as_of_date IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL)) AS duplicate_keys, (SELECT count(*) FROM prior_signals WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL))::BIGINT AS orphan_ad_ids
