SELECT * EXCLUDE (perf_id) FROM ad_performance WHERE impressions >= 0 AND clicks >= 0
