WITH e AS (SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) AS s FROM enriched_clicks UNION ALL SELECT lower(regexp_replace(email, '^\s+|\s+$', '', 'g')) FROM ad_connections),
p AS (SELECT s, string_split(s, '@') AS parts FROM e WHERE s IS NOT NULL),
c AS (SELECT s, regexp_replace(regexp_replace(parts[1], '\+.*$', ''), '[._]', '', 'g') || '@' || parts[2] AS canonical FROM p
  WHERE len(parts) = 2 AND length(parts[1]) > 0 AND length(parts[2]) > 0)
SELECT canonical, count(DISTINCT s) AS variants, count(*) AS rows FROM c GROUP BY canonical HAVING count(DISTINCT s) >= 2
