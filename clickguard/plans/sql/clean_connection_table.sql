WITH cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections),
ccn AS (SELECT conn_id, ad_id, CASE WHEN regexp_replace(ip_address, '^\s+|\s+$', '', 'g') = '999.999.999.999' THEN NULL ELSE regexp_replace(ip_address, '^\s+|\s+$', '', 'g') END AS ip_address, connection_datetime, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g'), '[a-z0-9._%-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g') END AS email FROM cn)
SELECT * FROM ccn
