SELECT count_if(fraud_cluster_id > 0) AS ring_rows, count(DISTINCT CASE WHEN fraud_cluster_id > 0 THEN fraud_cluster_id END) AS rings FROM enriched_clicks
