SELECT a.campaign_name, p.date, sum(p.impressions)::BIGINT AS total_impressions, sum(p.clicks)::BIGINT AS total_clicks,
  (CASE WHEN ((sum(p.impressions))::HUGEINT) = 0 OR ((sum(p.impressions))::HUGEINT) IS NULL OR ((sum(p.clicks))::HUGEINT * 10000) IS NULL THEN NULL ELSE (sign(((sum(p.clicks))::HUGEINT * 10000)) * sign(((sum(p.impressions))::HUGEINT)) * ((2 * abs(((sum(p.clicks))::HUGEINT * 10000)) + abs(((sum(p.impressions))::HUGEINT))) // (2 * abs(((sum(p.impressions))::HUGEINT)))))::DOUBLE / 10000 END) AS ctr
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name, p.date
