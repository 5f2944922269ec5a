SELECT ad_id, avg(ctr::DOUBLE) AS ctr_7d, avg(conversion_rate::DOUBLE) AS conv_rate_7d FROM ad_performance WHERE date >= DATE '2026-03-25' AND ad_id IS NOT NULL GROUP BY ad_id
