SELECT 'ip' AS hub_kind, ip::VARCHAR AS hub_value, count(DISTINCT user_id) AS members, count(*) AS rows FROM enriched_clicks
  WHERE ip IS NOT NULL AND user_id IS NOT NULL GROUP BY ip HAVING count(DISTINCT user_id) >= 20
UNION ALL SELECT 'fingerprint', device_fingerprint, count(DISTINCT user_id), count(*) FROM enriched_clicks
  WHERE device_fingerprint IS NOT NULL AND user_id IS NOT NULL GROUP BY device_fingerprint HAVING count(DISTINCT user_id) >= 10
UNION ALL SELECT 'email', email, count(DISTINCT device_fingerprint), count(*) FROM enriched_clicks
  WHERE email IS NOT NULL AND device_fingerprint IS NOT NULL GROUP BY email HAVING count(DISTINCT device_fingerprint) >= 3
