SELECT perf_id, ad_id, CASE WHEN ctr > 0.5 THEN 1 ELSE 0 END AS suspicious_ctr FROM ad_performance
