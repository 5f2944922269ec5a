WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks),
cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections),
c AS (SELECT ad_id, ip_address, click_time, max(click_id) AS click_id FROM rc
  WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL AND click_time IS NOT NULL GROUP BY ALL)
SELECT cn.conn_id, cn.ad_id, cn.ip_address, cn.connection_datetime, c.click_id, c.click_time,
  (epoch_us(cn.connection_datetime) - epoch_us(c.click_time)) / 1e6 AS seconds_to_signup
FROM cn ASOF LEFT JOIN c
  ON cn.ad_id = c.ad_id AND cn.ip_address = c.ip_address AND cn.connection_datetime >= c.click_time
