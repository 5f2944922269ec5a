WITH x AS (
  SELECT 'ip:' || ip::VARCHAR AS src, 'email:' || email AS dst, 'ip_email' AS kind FROM enriched_clicks
  UNION ALL SELECT 'ip:' || ip::VARCHAR, 'device:' || device_fingerprint, 'ip_device' FROM enriched_clicks
  UNION ALL SELECT 'email:' || email, 'campaign:' || ad_id, 'email_campaign' FROM enriched_clicks
  UNION ALL SELECT 'device:' || device_fingerprint, 'app:' || app::VARCHAR, 'device_app' FROM enriched_clicks)
SELECT src, dst, kind, count(*) AS weight FROM x WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
