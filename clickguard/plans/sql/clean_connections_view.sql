WITH cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections),
cnv AS (SELECT ad_id, ip_address, connection_datetime, CASE WHEN regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}') THEN lower(email) END AS email FROM cn)
SELECT * FROM cnv
