WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
days AS (SELECT ad_id, ip_address, CAST(click_time AS DATE) AS as_of_date FROM rc
  WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL AND click_time IS NOT NULL),
judged AS (SELECT d.*, s.snapshot_date, s.fraud_suspected, s.fraud_risk_score
  FROM days d ASOF LEFT JOIN risk_snapshots s ON d.ip_address = s.ip_address AND d.as_of_date > s.snapshot_date)
SELECT ad_id, as_of_date, count(*) AS clicks, count(snapshot_date) AS known_clicks,
  count(*) FILTER (WHERE fraud_suspected) AS suspected_clicks, avg(fraud_risk_score) AS avg_risk_score
FROM judged GROUP BY ad_id, as_of_date
