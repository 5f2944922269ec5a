"""Shared SQL fragments used to write the per-query reference statements.

Running this module rewrites the ``.sql`` files of this package.
"""

from __future__ import annotations

import pathlib

AS_OF = "TIMESTAMP '2026-04-01 00:00:00'"
MINUTE_BEFORE = "TIMESTAMP '2026-03-31 23:59:00'"
DAY_BEFORE = "TIMESTAMP '2026-03-31 00:00:00'"
AS_OF_DATE = "DATE '2026-04-01'"

RC = "rc AS (SELECT * REPLACE (click_time AT TIME ZONE 'UTC' AS click_time) FROM raw_clicks)"
CONN = "cn AS (SELECT * REPLACE (connection_datetime AT TIME ZONE 'UTC' AS connection_datetime) FROM ad_connections)"
ADS = "ad AS (SELECT * REPLACE (created_at AT TIME ZONE 'UTC' AS created_at) FROM ads)"


def strip(x: str) -> str:
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def title(x: str, alnum: bool) -> str:
    word, other = (r"[\p{L}\p{N}]", r"[^\p{L}\p{N}]") if alnum else (r"\p{L}", r"\P{L}")
    return (
        f"CASE WHEN {x} IS NULL THEN NULL ELSE array_to_string(list_transform(regexp_extract_all({x}, '({word}+|{other}+)', 1), "
        f"lambda r: CASE WHEN regexp_matches(r, '^{word}') THEN upper(substr(r, 1, 1)) || lower(substr(r, 2)) ELSE r END), '') END"
    )


def clean_email(x: str) -> str:
    s = f"lower({strip(x)})"
    s = f"regexp_replace({s}, '\\s*(\\(at\\)|\\[at\\])\\s*', '@', 'g')"
    s = f"regexp_replace({s}, '\\s*@\\s*', '@', 'g')"
    s = f"regexp_replace({s}, '[^a-z0-9@._-]', '', 'g')"
    return f"CASE WHEN regexp_full_match({s}, '[a-z0-9._%-]+@[a-z0-9.-]+\\.[a-z]{{2,}}') THEN {s} END"


def strict_email(x: str) -> str:
    return f"CASE WHEN regexp_full_match({x}, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\.[A-Za-z]{{2,}}') THEN lower({x}) END"


def clean_device(x: str) -> str:
    s = strip(x)
    return (
        f"CASE WHEN {s} IS NULL OR {s} = '' THEN NULL WHEN lower({s}) LIKE '%mobile%' THEN 'Mobile' "
        f"WHEN lower({s}) LIKE '%desk%' THEN 'Desktop' ELSE {title(s, False)} END"
    )


def clean_ip(x: str) -> str:
    return f"CASE WHEN {strip(x)} = '999.999.999.999' THEN NULL ELSE {strip(x)} END"


IPV4_SHAPE = r"'[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}'"


def valid_ip(x: str) -> str:
    return (
        f"(regexp_full_match({x}, {IPV4_SHAPE}) AND "
        f"list_bool_and(list_transform(string_split({x}, '.'), lambda g: coalesce(TRY_CAST(g AS INTEGER) <= 255, false))))"
    )


def round_ratio(a: str, b: str, places: int) -> str:
    """a / b rounded half away from zero to ``places``, exactly, in integer arithmetic; NULL on 0."""
    scale = 10**places
    num = f"(({a})::HUGEINT * {scale})"
    den = f"(({b})::HUGEINT)"
    return (
        f"(CASE WHEN {den} = 0 OR {den} IS NULL OR {num} IS NULL THEN NULL ELSE "
        f"(sign({num}) * sign({den}) * ((2 * abs({num}) + abs({den})) // (2 * abs({den}))))::DOUBLE / {scale} END)"
    )


CLICKS_VIEW = (
    "cv AS (SELECT ad_id, ip_address, nullif(trim(lower(device_type)), '') AS device_type, click_time, referrer_url, user_agent "
    f"FROM rc WHERE click_time IS NOT NULL AND regexp_full_match(ip_address, {IPV4_SHAPE}))"
)
ADS_VIEW = (
    f"av AS (SELECT DISTINCT ad_id, {title('trim(advertiser)', True)} AS advertiser, {title('trim(campaign_name)', True)} AS campaign_name, "
    f"{title('trim(category)', True)} AS category, created_at FROM ad WHERE ad_id IS NOT NULL)"
)
CONN_VIEW = f"cnv AS (SELECT ad_id, ip_address, connection_datetime, {strict_email('email')} AS email FROM cn)"
CLEAN_CLICKS = (
    f"cc AS (SELECT click_id, ad_id, {clean_ip('ip_address')} AS ip_address, {clean_device('device_type')} AS device_type, "
    "click_time, referrer_url, user_agent, NULL::VARCHAR AS email FROM rc WHERE click_time IS NOT NULL)"
)
CLEAN_CONNS = (
    f"ccn AS (SELECT conn_id, ad_id, {clean_ip('ip_address')} AS ip_address, connection_datetime, {clean_email('email')} AS email FROM cn)"
)

HITS_GROUPS = f"""g AS (SELECT ad_id, ip_address, device_type, count(*) AS n_clicks FROM rc GROUP BY ALL),
p AS (SELECT ad_id, count(*) AS P, max(CASE WHEN ctr > 0.5 THEN 1 ELSE 0 END) AS any_ctr FROM ad_performance WHERE ad_id IS NOT NULL GROUP BY ad_id),
t AS (SELECT ip_address, count(*) AS T FROM rc WHERE ip_address IS NOT NULL GROUP BY ip_address),
b AS (SELECT ad_id, ip_address, count(*) AS B FROM rc WHERE click_time >= {MINUTE_BEFORE} AND ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY ALL),
r AS (SELECT g.ad_id, g.ip_address, g.device_type, g.n_clicks, (g.n_clicks * greatest(coalesce(p.P, 0), 1))::BIGINT AS total_clicks_ip,
  (CASE WHEN p.P IS NULL THEN NULL ELSE p.any_ctr END)::INTEGER AS suspicious_ctr,
  CASE WHEN t.T > 10 THEN 'High IP usage' END AS reason_ip,
  CASE WHEN b.B > 5 THEN 'Burst clicks' END AS reason_burst,
  CASE WHEN g.device_type IS NULL THEN 'Missing device info' END AS reason_missing_device,
  CASE WHEN g.ip_address = '999.999.999.999' THEN 'Invalid IP' END AS reason_invalid_ip,
  CASE WHEN g.ip_address = '255.255.255.255' THEN 'Edge IP' END AS reason_edge_ip
  FROM g LEFT JOIN p ON g.ad_id = p.ad_id LEFT JOIN t ON g.ip_address = t.ip_address
  LEFT JOIN b ON g.ad_id = b.ad_id AND g.ip_address = b.ip_address),
hits AS (SELECT * EXCLUDE (reason_edge_ip) FROM r WHERE reason_ip IS NOT NULL OR reason_burst IS NOT NULL
  OR reason_missing_device IS NOT NULL OR reason_invalid_ip IS NOT NULL OR suspicious_ctr = 1)"""

SUSPECTS = (
    "sus AS (SELECT click_id, ad_id, ip_address, device_type, click_time FROM rc WHERE click_time IS NOT NULL "
    "AND ip_address IN (SELECT ip_address FROM hits WHERE ip_address IS NOT NULL))"
)

TRAILING = """tc AS (SELECT click_id, ad_id, ip_address, click_time, device_type, referrer_url,
  count(*) OVER (PARTITION BY ad_id, ip_address ORDER BY click_time RANGE BETWEEN INTERVAL 5 MINUTE PRECEDING AND CURRENT ROW) AS cnt_5min
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL)"""

DAILY_STATS = """ds AS (SELECT CAST(click_time AS DATE) AS as_of_date, ad_id, ip_address, count(*)::INTEGER AS clicks_day,
  count(DISTINCT device_type)::INTEGER AS uniq_devices_day, count(DISTINCT referrer_url)::INTEGER AS uniq_referrers_day,
  max(cnt_5min)::INTEGER AS burst_max_5min, sum(CASE WHEN hour(click_time) <= 5 THEN 1 ELSE 0 END) AS night
  FROM tc GROUP BY 1, 2, 3)"""

STAGED = f"""st AS (SELECT click_id, ad_id, CASE WHEN {valid_ip('ip_address')} THEN ip_address END AS ip_inet,
  nullif(trim(lower(device_type)), '') AS device_type_norm, click_time AS click_ts,
  coalesce(lower(regexp_extract(referrer_url, '^(?:https?://)?(?:www\\.)?([^/:?#]+)', 1)), '') AS ref_domain,
  referrer_url, user_agent,
  click_time > TIMESTAMP '2026-04-02 00:00:00' AS future_time,
  click_time < TIMESTAMP '2016-04-01 00:00:00' AS ancient_time,
  regexp_matches(user_agent, '(?i)(bot|spider|crawler|curl|wget)') AS bot_ua,
  (device_type IS NULL OR trim(device_type) = '') AS missing_device,
  CASE WHEN ip_address IS NULL THEN NULL ELSE NOT {valid_ip('ip_address')} END AS invalid_ip
  FROM rc WHERE click_time IS NOT NULL)"""

DEDUP = """dd AS (SELECT * EXCLUDE (r), 1 AS rn FROM (SELECT *, row_number() OVER (PARTITION BY ad_id, ip_inet, date_trunc('second', click_ts)
  ORDER BY click_ts, ref_domain, click_id) AS r FROM st) WHERE r = 1)"""

RISKY = "(coalesce(lower(email) LIKE '%mailinator.com%', false) OR coalesce(lower(email) LIKE '%tempmail.com%', false) OR coalesce(lower(email) LIKE '%dispostable.com%', false))"

RISK = f"""pa AS (SELECT ad_id, count(*) AS P, coalesce(sum(clicks), 0) AS SC, coalesce(sum(conversions), 0) AS SV FROM ad_performance WHERE ad_id IS NOT NULL GROUP BY ad_id),
ca AS (SELECT ad_id, count(*) AS C, sum(CASE WHEN {RISKY} THEN 1 ELSE 0 END) AS R FROM ccn WHERE ad_id IS NOT NULL GROUP BY ad_id),
ctx AS (SELECT cc.*, P, C, SC, SV, R FROM cc JOIN pa USING (ad_id) JOIN ca USING (ad_id) WHERE cc.ip_address IS NOT NULL),
m AS (SELECT ip_address, sum(C * SC)::BIGINT AS total_clicks, sum(C * SV)::BIGINT AS total_conversions,
  CASE WHEN sum(C * SV) = 0 THEN 'Infinity'::DOUBLE ELSE sum(C * SC)::DOUBLE / sum(C * SV)::DOUBLE END AS click_to_conv_ratio,
  CASE WHEN sum(P * C) > 1 THEN ((epoch_us(max(click_time)) - epoch_us(min(click_time))) / 1000000.0) / (sum(P * C)::BIGINT - 1) END AS avg_time_between_clicks_sec,
  count(DISTINCT device_type)::BIGINT AS unique_devices_per_ip,
  sum(P * R)::DOUBLE / sum(P * C)::DOUBLE AS avg_email_risk_score
  FROM ctx GROUP BY ip_address),
fl AS (SELECT *, coalesce(click_to_conv_ratio > 50, false) AS flag_high_click_to_conv_ratio,
  coalesce(avg_time_between_clicks_sec < 5, false) AS flag_short_avg_time_between_clicks,
  coalesce(unique_devices_per_ip > 5, false) AS flag_many_devices_per_ip,
  coalesce(avg_email_risk_score > 0.5, false) AS flag_high_email_risk FROM m),
risk AS (SELECT *, (flag_high_click_to_conv_ratio::INTEGER + flag_short_avg_time_between_clicks::INTEGER + flag_many_devices_per_ip::INTEGER + flag_high_email_risk::INTEGER) AS fraud_risk_score,
  (flag_high_click_to_conv_ratio::INTEGER + flag_short_avg_time_between_clicks::INTEGER + flag_many_devices_per_ip::INTEGER + flag_high_email_risk::INTEGER) >= 2 AS fraud_suspected FROM fl)"""

GAPS = """gp AS (SELECT ad_id, (epoch_us(click_time) - epoch_us(lag(click_time) OVER (PARTITION BY ad_id ORDER BY click_time))) / 1000000.0 AS gap FROM cv WHERE ad_id IS NOT NULL),
gaps AS (SELECT ad_id, avg(gap) AS avg_time_between_clicks, median(gap) AS median_time_between_clicks FROM gp WHERE gap IS NOT NULL GROUP BY ad_id)"""

DAILY = "dc AS (SELECT ad_id, CAST(click_time AS DATE) AS as_of_date, count(*) AS clicks_day FROM rc WHERE ad_id IS NOT NULL AND click_time IS NOT NULL GROUP BY 1, 2)"
NEAREST = """nr AS (SELECT dc.ad_id, dc.as_of_date, dc.clicks_day, p.perf_id, p.date, p.impressions, p.clicks AS perf_clicks, p.ctr, p.conversions,
  p.conversion_rate, p.bounce_rate, p.fraud,
  row_number() OVER (PARTITION BY dc.ad_id, dc.as_of_date ORDER BY abs(p.date - dc.as_of_date), p.date, p.perf_id) AS k
  FROM dc LEFT JOIN ad_performance p ON p.ad_id = dc.ad_id),
nearest AS (SELECT * EXCLUDE (k) FROM nr WHERE k = 1)"""
TRAINING = """tr AS (SELECT n.ad_id, n.as_of_date, coalesce(n.clicks_day::DOUBLE, 0.0) AS clicks_day, coalesce(n.impressions::DOUBLE, 0.0) AS impressions,
  coalesce(n.perf_clicks::DOUBLE, 0.0) AS perf_clicks, coalesce(n.conversions::DOUBLE, 0.0) AS conversions, coalesce(n.ctr::DOUBLE, 0.0) AS ctr,
  coalesce(n.conversion_rate::DOUBLE, 0.0) AS conversion_rate, coalesce(n.bounce_rate::DOUBLE, 0.0) AS bounce_rate,
  coalesce(regexp_replace(lower(""" + strip("a.category") + """), '\\s+', ' ', 'g'), 'unknown') AS category_norm,
  CASE WHEN n.fraud THEN 1 ELSE 0 END AS label
  FROM nearest n LEFT JOIN ads a ON a.ad_id = n.ad_id)"""

SCORED = "sc AS (SELECT coalesce(ctr::DOUBLE, 0.0) AS score, CASE WHEN fraud THEN 1 ELSE 0 END AS label FROM ad_performance)"
CURVE = """ps AS (SELECT score AS threshold, sum(label) AS pos, sum(1 - label) AS neg FROM sc GROUP BY score),
cu AS (SELECT threshold, pos, neg, sum(pos) OVER (ORDER BY threshold DESC) AS tp, sum(neg) OVER (ORDER BY threshold DESC) AS fp, sum(pos) OVER () AS P FROM ps),
curve AS (SELECT threshold, tp::BIGINT AS tp, fp::BIGINT AS fp, tp::DOUBLE / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp::DOUBLE / P END AS recall, pos, neg FROM cu)"""
TUNED = """tg AS (SELECT threshold, precision, recall, 'recall_target' AS rule FROM curve WHERE recall >= 0.8 ORDER BY precision DESC, threshold ASC LIMIT 1),
tf AS (SELECT threshold, precision, recall, 'best_f1' AS rule FROM curve WHERE recall IS NOT NULL
  ORDER BY 2 * precision * recall / (precision + recall + 1e-9) DESC, threshold ASC LIMIT 1),
tuned AS (SELECT * FROM tg UNION ALL SELECT * FROM tf WHERE NOT EXISTS (SELECT 1 FROM tg))"""


def q(*ctes: str, body: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n" + body.strip() + "\n"


AD_FEATURE_PARTS = f"""vol AS (SELECT cv.ad_id, count(*) AS total_clicks, count(DISTINCT ip_address) AS unique_ips FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY cv.ad_id),
volume AS (SELECT vol.ad_id, total_clicks, unique_ips, total_clicks::DOUBLE / unique_ips AS clicks_per_unique_ip, av.advertiser, av.category FROM vol LEFT JOIN av ON av.ad_id = vol.ad_id),
pairs AS (SELECT ad_id, ip_address, count(*) AS n FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY ALL),
susp AS (SELECT ad_id, sum(CASE WHEN n > 10 THEN 1 ELSE 0 END)::DOUBLE / count(*) AS ratio_suspicious_ips FROM pairs GROUP BY ad_id),
temp AS (SELECT ad_id, avg(CASE WHEN instr(email, '@') > 0 AND substr(email, instr(email, '@') + 1) IN ('mailinator.com', 'tempmail.com', '10minutemail.com') THEN 1.0 ELSE 0.0 END) AS ratio_temp_emails FROM cnv WHERE ad_id IS NOT NULL GROUP BY ad_id),
cp AS (SELECT DISTINCT ad_id, ip_address FROM cnv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL),
ipads AS (SELECT ip_address, count(*) AS a FROM cp GROUP BY ip_address),
farm AS (SELECT cp.ad_id, max(a) AS max_ads_per_ip FROM cp JOIN ipads USING (ip_address) GROUP BY cp.ad_id),
shares AS (SELECT ad_id, avg(CASE WHEN device_type IS NULL OR {strip('device_type')} = '' THEN 1.0 ELSE 0.0 END) AS ratio_invalid_devices,
  avg(CASE WHEN ip_address = '255.255.255.255' THEN 1.0 ELSE 0.0 END) AS ratio_broadcast_ips FROM cv WHERE ad_id IS NOT NULL GROUP BY ad_id)"""


def statements() -> dict[str, str]:
    s: dict[str, str] = {}
    s["ip_total_clicks"] = "SELECT ip_address, count(*) AS total_clicks FROM raw_clicks GROUP BY ip_address\n"
    s["recent_click_bursts"] = q(RC, body=f"SELECT ad_id, ip_address, count(*) AS clicks_in_minute FROM rc WHERE click_time >= {MINUTE_BEFORE} GROUP BY ALL")
    s["performance_ctr_flags"] = "SELECT perf_id, ad_id, CASE WHEN ctr > 0.5 THEN 1 ELSE 0 END AS suspicious_ctr FROM ad_performance\n"
    s["fraud_rule_hits"] = q(RC, HITS_GROUPS, body="SELECT * FROM hits ORDER BY total_clicks_ip DESC")
    s["fraud_rule_preview"] = q(RC, HITS_GROUPS, body="""SELECT * EXCLUDE (reason_invalid_ip) FROM r WHERE reason_ip IS NOT NULL OR reason_burst IS NOT NULL
  OR reason_missing_device IS NOT NULL OR reason_edge_ip IS NOT NULL OR suspicious_ctr = 1
  ORDER BY total_clicks_ip DESC, ad_id ASC NULLS FIRST, ip_address ASC NULLS FIRST, device_type ASC NULLS FIRST LIMIT 20""")
    s["suspect_click_rows"] = q(RC, HITS_GROUPS, SUSPECTS, body="SELECT * FROM sus")
    s["top_suspect_ips"] = q(RC, HITS_GROUPS, body="SELECT ip_address, sum(total_clicks_ip)::BIGINT AS total_clicks_ip FROM hits WHERE ip_address IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 15")
    s["top_suspect_ads"] = q(RC, HITS_GROUPS, body="SELECT ad_id, sum(total_clicks_ip)::BIGINT AS total_clicks_ip FROM hits WHERE ad_id IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10")
    s["suspect_clicks_hourly"] = q(RC, HITS_GROUPS, SUSPECTS, "h AS (SELECT date_trunc('hour', click_time) AS hour, count(*) AS c FROM sus GROUP BY 1)",
        "grid AS (SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h HAVING count(*) > 0)",
        body="SELECT grid.hour, coalesce(h.c, 0)::BIGINT AS sus_clicks_per_hour FROM grid LEFT JOIN h USING (hour)")
    s["trailing_click_counts"] = q(RC, TRAILING, body="SELECT click_id, ad_id, ip_address, click_time, cnt_5min FROM tc")
    s["daily_click_stats"] = q(RC, TRAILING, DAILY_STATS, body="SELECT * EXCLUDE (night) FROM ds")
    s["ads_per_ip_last_24h"] = q(RC, body=f"SELECT CAST(click_time AS DATE) AS as_of_date, ip_address, count(DISTINCT ad_id)::INTEGER AS uniq_ads_ip_24h FROM rc WHERE click_time >= {DAY_BEFORE} AND ip_address IS NOT NULL GROUP BY 1, 2")
    s["ad_performance_7d"] = "SELECT ad_id, avg(ctr::DOUBLE) AS ctr_7d, avg(conversion_rate::DOUBLE) AS conv_rate_7d FROM ad_performance WHERE date >= DATE '2026-03-25' AND ad_id IS NOT NULL GROUP BY ad_id\n"
    s["night_click_share"] = q(RC, body="""SELECT CAST(click_time AS DATE) AS as_of_date, ad_id, ip_address, avg(CASE WHEN hour(click_time) BETWEEN 0 AND 5 THEN 1.0 ELSE 0.0 END) AS night_click_rate
  FROM rc WHERE click_time IS NOT NULL AND ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY 1, 2, 3""")
    s["upsert_fraud_signals"] = q(RC, TRAILING, DAILY_STATS,
        f"a24 AS (SELECT CAST(click_time AS DATE) AS as_of_date, ip_address, count(DISTINCT ad_id)::INTEGER AS u FROM rc WHERE click_time >= {DAY_BEFORE} AND ip_address IS NOT NULL GROUP BY 1, 2)",
        "p7 AS (SELECT ad_id, sum((ctr * 10000)::BIGINT) AS cs, count(ctr) AS ck, sum((conversion_rate * 10000)::BIGINT) AS vs, count(conversion_rate) AS vk FROM ad_performance WHERE date >= DATE '2026-03-25' AND ad_id IS NOT NULL GROUP BY ad_id)",
        f"""nw AS (SELECT ds.as_of_date, ds.ad_id, ds.ip_address, clicks_day, uniq_devices_day, uniq_referrers_day, burst_max_5min,
  coalesce(a24.u, 1)::INTEGER AS uniq_ads_ip_24h,
  coalesce({round_ratio('cs', 'ck * 10000', 4)}, 0)::DECIMAL(6,4) AS ctr_7d,
  coalesce({round_ratio('vs', 'vk * 10000', 4)}, 0)::DECIMAL(6,4) AS conv_rate_7d,
  {round_ratio('night', 'clicks_day', 4)}::DECIMAL(6,4) AS night_click_rate,
  ds.ip_address = '255.255.255.255' AS invalid_ip_flag, uniq_devices_day = 0 AS missing_device_flag,
  coalesce(2 * cs > ck * 10000, false) AS suspicious_ctr_flag
  FROM ds LEFT JOIN a24 ON a24.as_of_date = ds.as_of_date AND a24.ip_address = ds.ip_address LEFT JOIN p7 ON p7.ad_id = ds.ad_id)""",
        body="""SELECT * FROM nw UNION ALL
SELECT DISTINCT * FROM prior_signals ps WHERE NOT EXISTS (SELECT 1 FROM nw WHERE nw.as_of_date = ps.as_of_date AND nw.ad_id = ps.ad_id AND nw.ip_address = ps.ip_address)""")
    s["stage_clicks"] = q(RC, STAGED, body="SELECT * FROM st")
    s["dedup_staged_clicks"] = q(RC, STAGED, DEDUP, body="SELECT * FROM dd")
    s["data_quality_kpis"] = q(RC, STAGED, DEDUP, body="""SELECT count(*) AS total, count_if(invalid_ip) AS invalid_ip, count_if(missing_device) AS missing_device,
  count_if(future_time) AS future_time, count_if(ancient_time) AS ancient_time, count_if(bot_ua) AS bot_ua, count(*) AS n_clean,
  (SELECT count(*) FROM dd) AS n_dedup, count(*) - (SELECT count(*) FROM dd) AS removed_duplicates FROM st""")
    s["flag_invalid_emails"] = f"SELECT conn_id, email, {clean_email('email')} AS email_clean, ({clean_email('email')}) IS NULL AS invalid_email_flag FROM ad_connections\n"
    s["clean_click_table"] = q(RC, CLEAN_CLICKS, body="SELECT * FROM cc")
    s["clean_connection_table"] = q(CONN, CLEAN_CONNS, body="SELECT * FROM ccn")
    s["clean_ads_view"] = q(ADS, ADS_VIEW, body="SELECT * FROM av")
    s["clean_clicks_view"] = q(RC, CLICKS_VIEW, body="SELECT * FROM cv")
    s["clean_performance_view"] = "SELECT * EXCLUDE (perf_id) FROM ad_performance WHERE impressions >= 0 AND clicks >= 0\n"
    s["clean_connections_view"] = q(CONN, CONN_VIEW, body="SELECT * FROM cnv")
    s["refresh_clean_layer"] = q(RC, CONN, ADS, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, body="""SELECT 'clean_ads' AS table_name, count(*) AS row_count FROM av
UNION ALL SELECT 'clean_clicks', count(*) FROM cv
UNION ALL SELECT 'clean_performance', count(*) FROM ad_performance WHERE impressions >= 0 AND clicks >= 0
UNION ALL SELECT 'clean_connections', count(*) FROM cnv""")
    s["latest_clicks"] = q(RC, body="SELECT * FROM rc ORDER BY click_time DESC NULLS FIRST, click_id DESC LIMIT 5")
    s["device_distribution"] = "SELECT trim(lower(device_type)) AS device_type_clean, count(*) AS clicks FROM raw_clicks GROUP BY 1\n"
    def keys(name, key, orphan=True):
        null = " OR ".join(f"{k} IS NULL" for k in key)
        notnull = " AND ".join(f"{k} IS NOT NULL" for k in key)
        orph = f"(SELECT count(*) FROM {name} WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL))" if orphan else "0"
        return (f"SELECT '{name}' AS table_name, (SELECT count(*) FROM {name} WHERE {null}) AS null_keys, "
                f"(SELECT count(*) FROM {name} WHERE {notnull}) - (SELECT count(*) FROM (SELECT DISTINCT {', '.join(key)} FROM {name} WHERE {notnull})) AS duplicate_keys, "
                f"{orph}::BIGINT AS orphan_ad_ids")
    s["check_table_keys"] = "\nUNION ALL ".join([
        keys("ads", ["ad_id"], False), keys("raw_clicks", ["click_id"]), keys("ad_performance", ["perf_id"]),
        keys("ad_connections", ["conn_id"]), keys("prior_signals", ["as_of_date", "ad_id", "ip_address"]),
    ]) + "\n"
    s["profile_tables"] = """SELECT 'ads' AS table_name, count(*) AS row_count, min(created_at AT TIME ZONE 'UTC') AS min_time, max(created_at AT TIME ZONE 'UTC') AS max_time, 'ok' AS status FROM ads
UNION ALL SELECT 'raw_clicks', count(*), min(click_time AT TIME ZONE 'UTC'), max(click_time AT TIME ZONE 'UTC'), 'ok' FROM raw_clicks
UNION ALL SELECT 'ad_connections', count(*), min(connection_datetime AT TIME ZONE 'UTC'), max(connection_datetime AT TIME ZONE 'UTC'), 'ok' FROM ad_connections
UNION ALL SELECT 'ad_performance', count(*), min(date)::TIMESTAMP, max(date)::TIMESTAMP, 'ok' FROM ad_performance
"""
    def conform(name, key, ads_dep=True):
        dup = f"(SELECT {key} FROM {name} WHERE {key} IS NOT NULL GROUP BY {key} HAVING count(*) > 1)"
        reason = (f"CASE WHEN {key} IS NULL THEN 'null_key' WHEN {key} IN {dup} THEN 'duplicate_key' "
                  + ("WHEN ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM kept_ads) THEN 'orphan_ad_id' " if ads_dep else "")
                  + "END")
        return (f"SELECT '{name}' AS table_name, count(*) AS rows_in, count(*) FILTER (WHERE reason IS NULL) AS rows_kept, count(*) FILTER (WHERE reason = 'null_key') AS null_key, "
                f"count(*) FILTER (WHERE reason = 'duplicate_key') AS duplicate_key, count(*) FILTER (WHERE reason = 'orphan_ad_id') AS orphan_ad_id FROM (SELECT *, {reason} AS reason FROM {name})")
    s["conform_raw_tables"] = ("WITH kept_ads AS (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL AND ad_id NOT IN (SELECT ad_id FROM ads WHERE ad_id IS NOT NULL GROUP BY ad_id HAVING count(*) > 1))\n"
        + "\nUNION ALL ".join([conform("ads", "ad_id", False), conform("raw_clicks", "click_id"), conform("ad_performance", "perf_id"), conform("ad_connections", "conn_id")]) + "\n")
    s["ad_click_volume"] = q(RC, ADS, CLICKS_VIEW, ADS_VIEW, AD_FEATURE_PARTS.split(",\npairs AS")[0], body="SELECT * FROM volume")
    s["ad_click_gaps"] = q(RC, CLICKS_VIEW, GAPS, body="SELECT * FROM gaps")
    s["ad_suspicious_ip_ratio"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, body="SELECT * FROM susp")
    s["ad_ip_concentration"] = q(RC, CLICKS_VIEW, """pr AS (SELECT ad_id, ip_address, count(*) AS n FROM cv WHERE ad_id IS NOT NULL AND ip_address IS NOT NULL GROUP BY ALL)""",
        body="""SELECT ad_id, sum(n)::BIGINT AS clicks, count(*) AS unique_ips, max(n)::DOUBLE / sum(n) AS top_ip_share,
  sum(n * n)::DOUBLE / (sum(n) * sum(n)) AS ip_herfindahl FROM pr GROUP BY ad_id""")
    s["ad_temp_email_ratio"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, body="SELECT * FROM temp")
    s["ad_click_farm_score"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, body="SELECT * FROM farm")
    s["ad_invalid_device_ratio"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, body="SELECT ad_id, ratio_invalid_devices FROM shares")
    s["ad_broadcast_ip_ratio"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, body="SELECT ad_id, ratio_broadcast_ips FROM shares")
    s["build_ad_features"] = q(RC, ADS, CONN, CLICKS_VIEW, ADS_VIEW, CONN_VIEW, AD_FEATURE_PARTS, GAPS, body="""SELECT v.ad_id, v.total_clicks, v.unique_ips, v.advertiser, v.category, v.clicks_per_unique_ip,
  coalesce(g.avg_time_between_clicks, 0) AS avg_time_between_clicks, coalesce(g.median_time_between_clicks, 0) AS median_time_between_clicks,
  coalesce(s.ratio_suspicious_ips, 0) AS ratio_suspicious_ips, coalesce(t.ratio_temp_emails, 0) AS ratio_temp_emails,
  coalesce(f.max_ads_per_ip, 0) AS max_ads_per_ip, coalesce(h.ratio_invalid_devices, 0) AS ratio_invalid_devices,
  coalesce(h.ratio_broadcast_ips, 0) AS ratio_broadcast_ips
FROM volume v LEFT JOIN gaps g USING (ad_id) LEFT JOIN susp s USING (ad_id) LEFT JOIN temp t USING (ad_id)
  LEFT JOIN farm f USING (ad_id) LEFT JOIN shares h USING (ad_id)""")
    risk_ctes = (RC, CONN, CLEAN_CLICKS, CLEAN_CONNS, RISK)
    s["ip_click_conversion"] = q(*risk_ctes, body="SELECT ip_address, total_clicks, total_conversions, click_to_conv_ratio FROM risk")
    s["ip_click_gaps"] = q(*risk_ctes, body="SELECT ip_address, avg_time_between_clicks_sec FROM risk")
    s["ip_device_count"] = q(*risk_ctes, body="SELECT ip_address, unique_devices_per_ip FROM risk")
    s["ip_email_risk"] = q(*risk_ctes, body="SELECT ip_address, avg_email_risk_score FROM risk")
    s["build_ip_risk_features"] = q(*risk_ctes, body="SELECT * FROM risk")
    s["daily_fraud_summary"] = q(*risk_ctes, body=f"""SELECT {AS_OF_DATE} AS snapshot_date, count(*) AS total_ips, count_if(fraud_suspected) AS suspected_ips,
  {round_ratio('100 * count_if(fraud_suspected)', 'count(*)', 2)} AS suspected_ips_pct, avg(fraud_risk_score) AS avg_risk_score FROM risk""")
    s["high_risk_ips"] = q(*risk_ctes, body="""SELECT ip_address, total_clicks, total_conversions, click_to_conv_ratio, avg_time_between_clicks_sec, unique_devices_per_ip,
  avg_email_risk_score, fraud_risk_score, fraud_suspected FROM risk WHERE fraud_suspected ORDER BY fraud_risk_score DESC, total_clicks DESC, ip_address""")
    s["high_risk_device_distribution"] = q(*risk_ctes, body="""SELECT r.ip_address, r.device_type, count(*) AS clicks_from_device FROM raw_clicks r
  WHERE r.ip_address IN (SELECT ip_address FROM risk WHERE fraud_suspected) GROUP BY 1, 2""")
    s["fraud_trend"] = "SELECT snapshot_date, avg(fraud_risk_score) AS avg_risk_score, count_if(fraud_suspected) AS suspected_ips FROM risk_snapshots GROUP BY snapshot_date\n"
    s["campaign_fraud_impact"] = q(*risk_ctes, body=f"""SELECT a.campaign_name, count(DISTINCT c.ip_address) AS unique_ips, count_if(k.fraud_suspected) AS suspected_ips,
  {round_ratio('100 * count_if(k.fraud_suspected)', 'count(DISTINCT c.ip_address)', 2)} AS suspected_pct,
  count(DISTINCT CASE WHEN k.fraud_suspected THEN c.ip_address END) AS suspected_distinct_ips,
  {round_ratio('100 * count(DISTINCT CASE WHEN k.fraud_suspected THEN c.ip_address END)', 'count(DISTINCT c.ip_address)', 2)} AS suspected_distinct_pct
FROM ads a JOIN raw_clicks c ON c.ad_id = a.ad_id JOIN risk k ON k.ip_address = c.ip_address GROUP BY a.campaign_name""")
    s["campaign_daily_ctr"] = f"""SELECT a.campaign_name, p.date, sum(p.impressions)::BIGINT AS total_impressions, sum(p.clicks)::BIGINT AS total_clicks,
  {round_ratio('sum(p.clicks)', 'sum(p.impressions)', 4)} AS ctr
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name, p.date
"""
    s["campaign_fraud_rate"] = f"""SELECT a.campaign_name, {round_ratio('100 * count_if(p.fraud)', 'count(*)', 2)} AS fraud_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
"""
    s["conversion_funnel"] = f"""SELECT a.campaign_name, sum(p.clicks)::BIGINT AS total_clicks, sum(p.conversions)::BIGINT AS total_conversions,
  {round_ratio('100 * sum(p.conversions)', 'sum(p.clicks)', 2)} AS conversion_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
"""
    s["campaign_bounce_rate"] = f"""SELECT a.campaign_name, {round_ratio('sum((p.bounce_rate * 10000)::BIGINT)', '100 * count(p.bounce_rate)', 2)} AS avg_bounce_rate_pct
FROM ads a JOIN ad_performance p ON p.ad_id = a.ad_id GROUP BY a.campaign_name
"""
    s["top_click_ips"] = "SELECT ip_address, count(*) AS total_clicks, count(DISTINCT ad_id) AS ads_clicked FROM raw_clicks GROUP BY ip_address ORDER BY total_clicks DESC, ip_address ASC NULLS LAST LIMIT 10\n"
    s["rapid_multi_ad_ips"] = q(CONN, body="""SELECT * FROM (SELECT ip_address, count(DISTINCT ad_id) AS ads_clicked, min(connection_datetime) AS first_seen, max(connection_datetime) AS last_seen,
  (epoch_us(max(connection_datetime)) - epoch_us(min(connection_datetime))) / 60000000.0 AS minutes_span FROM cn GROUP BY ip_address)
WHERE ads_clicked > 3 AND minutes_span < 10""")
    edges = "e AS (SELECT DISTINCT 'ip:' || ip_address AS src, 'ad:' || ad_id AS dst FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL)"
    s["ip_ad_graph_stats"] = q(edges, body="""SELECT 'ip' AS kind, count(DISTINCT src) AS n FROM e UNION ALL SELECT 'ad', count(DISTINCT dst) FROM e
UNION ALL SELECT 'edge', count(*) FROM e""")
    s["top_degree_ips"] = q(edges, body="SELECT substr(src, 4) AS ip_address, count(*) AS connections FROM e GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 10")
    s["induced_ip_ad_subgraph"] = """WITH k AS (SELECT * FROM raw_clicks WHERE ip_address IS NOT NULL AND ad_id IS NOT NULL),
ips AS (SELECT ip_address FROM k GROUP BY ip_address ORDER BY min(click_id), ip_address LIMIT 20),
ads_ AS (SELECT ad_id FROM k GROUP BY ad_id ORDER BY min(click_id), ad_id LIMIT 10)
SELECT DISTINCT ip_address, ad_id FROM k WHERE ip_address IN (SELECT * FROM ips) AND ad_id IN (SELECT * FROM ads_)
"""
    s["entity_link_edges"] = """WITH x AS (
  SELECT 'ip:' || ip::VARCHAR AS src, 'email:' || email AS dst, 'ip_email' AS kind FROM enriched_clicks
  UNION ALL SELECT 'ip:' || ip::VARCHAR, 'device:' || device_fingerprint, 'ip_device' FROM enriched_clicks
  UNION ALL SELECT 'email:' || email, 'campaign:' || ad_id, 'email_campaign' FROM enriched_clicks
  UNION ALL SELECT 'device:' || device_fingerprint, 'app:' || app::VARCHAR, 'device_app' FROM enriched_clicks)
SELECT src, dst, kind, count(*) AS weight FROM x WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY ALL
"""
    s["shared_identifier_hubs"] = """SELECT 'ip' AS hub_kind, ip::VARCHAR AS hub_value, count(DISTINCT user_id) AS members, count(*) AS rows FROM enriched_clicks
  WHERE ip IS NOT NULL AND user_id IS NOT NULL GROUP BY ip HAVING count(DISTINCT user_id) >= 20
UNION ALL SELECT 'fingerprint', device_fingerprint, count(DISTINCT user_id), count(*) FROM enriched_clicks
  WHERE device_fingerprint IS NOT NULL AND user_id IS NOT NULL GROUP BY device_fingerprint HAVING count(DISTINCT user_id) >= 10
UNION ALL SELECT 'email', email, count(DISTINCT device_fingerprint), count(*) FROM enriched_clicks
  WHERE email IS NOT NULL AND device_fingerprint IS NOT NULL GROUP BY email HAVING count(DISTINCT device_fingerprint) >= 3
"""
    s["email_country_hops"] = """WITH r AS (SELECT email, upper(trim(country)) AS country, TRY_STRPTIME(click_time, '%Y-%m-%d %H:%M:%S') AS t FROM enriched_clicks),
k AS (SELECT * FROM r WHERE email IS NOT NULL AND country IS NOT NULL AND t IS NOT NULL),
l AS (SELECT *, lag(t) OVER w AS pt, lag(country) OVER w AS pc FROM k WINDOW w AS (PARTITION BY email ORDER BY t, country)),
h AS (SELECT email, count(*) AS hops, min(t) AS first_hop_time FROM l WHERE pt IS NOT NULL AND pc <> country AND epoch_us(t) - epoch_us(pt) <= 3600000000 GROUP BY email)
SELECT h.email, h.hops, h.first_hop_time, (SELECT count(DISTINCT country) FROM k WHERE k.email = h.email) AS countries FROM h
"""
    s["fraud_ring_summary"] = "SELECT count_if(fraud_cluster_id > 0) AS ring_rows, count(DISTINCT CASE WHEN fraud_cluster_id > 0 THEN fraud_cluster_id END) AS rings FROM enriched_clicks\n"
    s["email_alias_groups"] = f"""WITH e AS (SELECT lower({strip('email')}) AS s FROM enriched_clicks UNION ALL SELECT lower({strip('email')}) FROM ad_connections),
p AS (SELECT s, string_split(s, '@') AS parts FROM e WHERE s IS NOT NULL),
c AS (SELECT s, regexp_replace(regexp_replace(parts[1], '\\+.*$', ''), '[._]', '', 'g') || '@' || parts[2] AS canonical FROM p
  WHERE len(parts) = 2 AND length(parts[1]) > 0 AND length(parts[2]) > 0)
SELECT canonical, count(DISTINCT s) AS variants, count(*) AS rows FROM c GROUP BY canonical HAVING count(DISTINCT s) >= 2
"""
    uid = ("'U' || lpad(list_reduce([0::HUGEINT] || list_transform(range(0, 8), lambda i: ('0x' || substr(sha256(ip::VARCHAR || '|' || device::VARCHAR || '|' || os::VARCHAR), i * 8 + 1, 8))::UBIGINT::HUGEINT), "
           "lambda a, b: (a * 4294967296 + b) % 1000000)::VARCHAR, 7, '0')")
    s["derive_click_identities"] = f"SELECT ip, app, device, os, channel, {uid} AS user_id, substr(md5(device::VARCHAR || '-' || os::VARCHAR || '-' || app::VARCHAR || '-' || channel::VARCHAR), 1, 16) AS device_fingerprint FROM source_clicks\n"
    s["ad_daily_clicks"] = q(RC, DAILY, body="SELECT * FROM dc")
    s["join_same_day_performance"] = q(RC, DAILY, body="""SELECT dc.ad_id, dc.as_of_date, dc.clicks_day, p.perf_id, p.impressions, p.clicks AS perf_clicks, p.ctr, p.conversions,
  p.conversion_rate, p.bounce_rate, p.fraud FROM dc LEFT JOIN ad_performance p ON p.ad_id = dc.ad_id AND p.date = dc.as_of_date""")
    s["join_nearest_day_performance"] = q(RC, DAILY, NEAREST, body="SELECT * FROM nearest")
    s["fraud_training_set"] = q(RC, DAILY, NEAREST, TRAINING, body="SELECT * FROM tr")
    s["heuristic_fraud_label"] = q(RC, DAILY, NEAREST, TRAINING, body="SELECT ad_id, as_of_date, CASE WHEN clicks_day >= 50 AND conversions = 0 THEN 1 ELSE 0 END AS label FROM tr")
    s["quantile_fraud_label"] = q(RC, DAILY, NEAREST, TRAINING, "v AS (SELECT ad_id, as_of_date, clicks_day - 10 * conversions AS v FROM tr)",
        body="SELECT ad_id, as_of_date, v, CASE WHEN v >= (SELECT quantile_cont(v, 0.98) FROM v) THEN 1 ELSE 0 END AS label FROM v")
    s["class_weights"] = q(RC, DAILY, NEAREST, TRAINING, body="SELECT label, count(*) AS rows, (SELECT count(*) FROM tr)::DOUBLE / (2 * count(*)) AS weight FROM tr GROUP BY label")
    s["precision_recall_curve"] = q(SCORED, CURVE, body="SELECT threshold, tp, fp, precision, recall FROM curve")
    s["roc_auc"] = q(SCORED, CURVE, body="""SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN (sum(pos * (sum_neg - fp)) + 0.5 * sum(pos * neg))::DOUBLE / (sum(pos) * sum(neg)) END AS roc_auc
FROM (SELECT *, sum(neg) OVER () AS sum_neg FROM curve)""")
    s["average_precision"] = q(SCORED, CURVE, body="SELECT CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN sum(pos * precision) / sum(pos) END AS average_precision FROM curve")
    s["tune_threshold"] = q(SCORED, CURVE, TUNED, body="SELECT * FROM tuned")
    s["confusion_matrix"] = q(SCORED, CURVE, TUNED, body="""SELECT 'default' AS threshold_kind, 0.5 AS threshold, count_if(label = 0 AND score < 0.5) AS tn, count_if(label = 0 AND score >= 0.5) AS fp,
  count_if(label = 1 AND score < 0.5) AS fn, count_if(label = 1 AND score >= 0.5) AS tp FROM sc
UNION ALL SELECT 'tuned', t.threshold, count_if(label = 0 AND score < t.threshold), count_if(label = 0 AND score >= t.threshold),
  count_if(label = 1 AND score < t.threshold), count_if(label = 1 AND score >= t.threshold) FROM sc, tuned t GROUP BY t.threshold""")
    s["classification_report"] = q(SCORED, """cm AS (SELECT count_if(label = 0 AND score < 0.5)::DOUBLE AS tn, count_if(label = 0 AND score >= 0.5)::DOUBLE AS fp,
  count_if(label = 1 AND score < 0.5)::DOUBLE AS fn, count_if(label = 1 AND score >= 0.5)::DOUBLE AS tp FROM sc)""",
        """pr AS (SELECT *, CASE WHEN tp + fp > 0 THEN tp / (tp + fp) ELSE 0 END AS p1, CASE WHEN tp + fn > 0 THEN tp / (tp + fn) ELSE 0 END AS r1,
  CASE WHEN tn + fn > 0 THEN tn / (tn + fn) ELSE 0 END AS p0, CASE WHEN tn + fp > 0 THEN tn / (tn + fp) ELSE 0 END AS r0 FROM cm)""",
        """f AS (SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1, CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f0,
  tp + fn AS s1, tn + fp AS s0, tn + fp + fn + tp AS n FROM pr)""",
        body="""SELECT '0' AS name, p0 AS precision, r0 AS recall, f0 AS f1, s0::BIGINT AS support FROM f
UNION ALL SELECT '1', p1, r1, f1, s1::BIGINT FROM f
UNION ALL SELECT 'accuracy', (tn + tp) / n, (tn + tp) / n, (tn + tp) / n, n::BIGINT FROM f
UNION ALL SELECT 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f0 + f1) / 2, n::BIGINT FROM f
UNION ALL SELECT 'weighted avg', (p0 * s0 + p1 * s1) / n, (r0 * s0 + r1 * s1) / n, (f0 * s0 + f1 * s1) / n, n::BIGINT FROM f""")
    return s


if __name__ == "__main__":
    here = pathlib.Path(__file__).parent
    for name, text in statements().items():
        (here / f"{name}.sql").write_text(text)
