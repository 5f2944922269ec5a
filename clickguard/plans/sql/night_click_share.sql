WITH rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks)
SELECT CAST(click_time AS DATE) AS as_of_date, ad_id, ip_address, avg(CASE WHEN hour(click_time) BETWEEN 0 AND 5 THEN 1.0 ELSE 0.0 END) AS night_click_rate
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY 1, 2, 3
