WITH cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections)
SELECT * FROM (SELECT ip_address, count(DISTINCT ad_id) AS ads_clicked, min(connection_datetime) AS first_seen, max(connection_datetime) AS last_seen,
  (epoch_us(max(connection_datetime)) - epoch_us(min(connection_datetime))) / 60000000.0 AS minutes_span FROM cn GROUP BY ip_address)
WHERE ads_clicked > 3 AND minutes_span < 10
