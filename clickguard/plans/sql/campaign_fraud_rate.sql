SELECT a.campaign_name, (CASE WHEN ((count(*))::HUGEINT) = 0 OR ((count(*))::HUGEINT) IS NULL OR ((100 * count_if(p.fraud))::HUGEINT * 100) IS NULL THEN NULL ELSE (sign(((100 * count_if(p.fraud))::HUGEINT * 100)) * sign(((count(*))::HUGEINT)) * ((2 * abs(((100 * count_if(p.fraud))::HUGEINT * 100)) + abs(((count(*))::HUGEINT))) // (2 * abs(((count(*))::HUGEINT)))))::DOUBLE / 100 END) AS fraud_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
