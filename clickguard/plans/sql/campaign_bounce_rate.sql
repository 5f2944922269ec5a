SELECT a.campaign_name, (CASE WHEN ((100 * count(p.bounce_rate))::HUGEINT) = 0 OR ((100 * count(p.bounce_rate))::HUGEINT) IS NULL OR ((sum((p.bounce_rate * 10000)::BIGINT))::HUGEINT * 100) IS NULL THEN NULL ELSE (sign(((sum((p.bounce_rate * 10000)::BIGINT))::HUGEINT * 100)) * sign(((100 * count(p.bounce_rate))::HUGEINT)) * ((2 * abs(((sum((p.bounce_rate * 10000)::BIGINT))::HUGEINT * 100)) + abs(((100 * count(p.bounce_rate))::HUGEINT))) // (2 * abs(((100 * count(p.bounce_rate))::HUGEINT)))))::DOUBLE / 100 END) AS avg_bounce_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
