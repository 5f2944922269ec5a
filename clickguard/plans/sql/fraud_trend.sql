SELECT snapshot_date, avg(fraud_risk_score) AS avg_risk_score, count_if(fraud_suspected) AS suspected_ips FROM risk_snapshots GROUP BY snapshot_date
