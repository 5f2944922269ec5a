WITH r AS (SELECT email, upper(trim(country)) AS country, TRY_STRPTIME(click_time, '%Y-%m-%d %H:%M:%S') AS t FROM enriched_clicks),
k AS (SELECT * FROM r WHERE email IS NOT NULL AND country IS NOT NULL AND t IS NOT NULL),
l AS (SELECT *, lag(t) OVER w AS pt, lag(country) OVER w AS pc FROM k WINDOW w AS (PARTITION BY email ORDER BY t, country)),
h AS (SELECT email, count(*) AS hops, min(t) AS first_hop_time FROM l WHERE pt IS NOT NULL AND pc <> country AND epoch_us(t) - epoch_us(pt) <= 3600000000 GROUP BY email)
SELECT h.email, h.hops, h.first_hop_time, (SELECT count(DISTINCT country) FROM k WHERE k.email = h.email) AS countries FROM h
