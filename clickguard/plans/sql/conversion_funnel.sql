SELECT a.campaign_name, sum(p.clicks)::BIGINT AS total_clicks, sum(p.conversions)::BIGINT AS total_conversions,
  (CASE WHEN ((sum(p.clicks))::HUGEINT) = 0 OR ((sum(p.clicks))::HUGEINT) IS NULL OR ((100 * sum(p.conversions))::HUGEINT * 100) IS NULL THEN NULL ELSE (sign(((100 * sum(p.conversions))::HUGEINT * 100)) * sign(((sum(p.clicks))::HUGEINT)) * ((2 * abs(((100 * sum(p.conversions))::HUGEINT * 100)) + abs(((sum(p.clicks))::HUGEINT))) // (2 * abs(((sum(p.clicks))::HUGEINT)))))::DOUBLE / 100 END) AS conversion_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
