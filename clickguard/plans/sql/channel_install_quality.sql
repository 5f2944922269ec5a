WITH s AS (SELECT channel, ip, is_attributed,
  try_strptime(trim(click_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS clicked,
  try_strptime(trim(attributed_time), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M:%S.%f']) AS installed FROM source_clicks)
SELECT channel, count(*) AS clicks, count(DISTINCT ip) AS ips, count(*) FILTER (is_attributed = 1) AS installs,
  count(*) FILTER (is_attributed = 1) / count(*) AS install_rate,
  quantile_cont((epoch_us(installed) - epoch_us(clicked)) / 1e6, 0.5) FILTER (is_attributed = 1) AS median_install_seconds
FROM s GROUP BY channel
