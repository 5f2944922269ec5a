SELECT conn_id, email, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g'), '[a-z0-9._%-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g') END AS email_clean, (CASE WHEN regexp_full_match(regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g'), '[a-z0-9._%-]+@[a-z0-9.-]+\.[a-z]{2,}') THEN regexp_replace(regexp_replace(regexp_replace(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '\s*(\(at\)|\[at\])\s*', '@', 'g'), '\s*@\s*', '@', 'g'), '[^a-z0-9@._-]', '', 'g') END) IS NULL AS invalid_email_flag FROM ad_connections
