"""Edge cases on small rows built here: NULLs, ties, boundaries and worked examples."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clickguard.functions import columns as C
from clickguard.functions.fuzzy import closest_word, CATEGORY_VOCABULARY
from clickguard.operators import cleaning, datasets, reports, rules, signals
from clickguard.sources.tables import schema_of

AS_OF = "2026-04-01 00:00:00"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def clicks_df(spark, rows):
    """Raw click rows (click_id, ad_id, ip, device, time, referrer, agent); made up for the test."""
    return spark.createDataFrame(rows, schema_of("raw_clicks"))


def test_ipv4_from_integer_codes(spark):
    df = spark.createDataFrame([(87540,), (-1,), (4294967297,)], "ip BIGINT")
    assert [r[0] for r in df.select(C.int_to_ipv4("ip")).collect()] == ["0.1.85.244", "255.255.255.255", "0.0.0.1"]


def test_identity_hashes(spark):
    df = spark.createDataFrame([(87540, 1, 13, 12, 497)], "ip BIGINT, device INT, os INT, app INT, channel INT")
    r = df.select(C.stable_user_id("ip", "device", "os"), C.device_fingerprint("device", "os", "app", "channel")).first()
    assert tuple(r) == ("U0850035", "590056e53bf3e79b")


def test_hash_mod_matches_python(spark):
    import hashlib

    texts = ["a|b|c", "87540|1|13", "", "x" * 300]
    got = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t STRING").select(C.hash_mod("t", 999_983)).collect()]
    assert got == [int(hashlib.sha256(t.encode()).hexdigest(), 16) % 999_983 for t in texts]


@pytest.mark.parametrize(
    "raw, repaired, strict",
    [
        ("John (at) Mail.com", "john@mail.com", None),
        (" Bob@X.org", "bob@x.org", None),
        ("a+promo3@x.com", "apromo3@x.com", "a+promo3@x.com"),
        ("bob@x", None, None),
        (None, None, None),
        ("Ann [at] site.io", "ann@site.io", None),
    ],
)
def test_email_cleaners(spark, raw, repaired, strict):
    df = spark.createDataFrame([(raw,)], "e STRING")
    assert tuple(df.select(C.clean_email("e"), C.strict_email("e")).first()) == (repaired, strict)


def test_device_labels(spark):
    df = spark.createDataFrame([("MOBILE",), ("moblie",), ("desk top",), ("smart tv",), ("  ",), (None,)], "d STRING")
    assert [r[0] for r in df.select(C.clean_device_type("d")).collect()] == ["Mobile", "Moblie", "Desktop", "Smart Tv", None, None]


def test_ip_validity_flags(spark):
    df = spark.createDataFrame([("255.255.255.255",), ("256.1.1.1",), ("1.2.3",), (None,)], "i STRING")
    assert [r[0] for r in df.select(~C.is_valid_ipv4("i")).collect()] == [False, True, True, None]


def test_referrer_domains(spark):
    df = spark.createDataFrame([("https://www.a.com/x",), ("https://WWW.a.com/",), ("a.com:80",), (None,)], "r STRING")
    assert [r[0] for r in df.select(C.referrer_domain("r")).collect()] == ["a.com", "www.a.com", "a.com", ""]


def test_fuzzy_categories():
    assert [closest_word(w, CATEGORY_VOCABULARY, 0.7) for w in ["retal", "tehc", "trail", "technology"]] == [
        "retail", "tech", "travel", "technology"
    ]


def test_title_case_rules(spark):
    df = spark.createDataFrame([("  LARSIT INC ",), ("spring push 4",)], "a STRING")
    assert [r[0] for r in cleaning.ads_view(
        df.select(F.lit("AD1").alias("ad_id"), F.col("a").alias("advertiser"), F.col("a").alias("campaign_name"),
                  F.col("a").alias("category"), F.lit(None).cast("timestamp").alias("created_at"))
    ).orderBy("advertiser").select("advertiser").collect()] == ["Larsit Inc", "Spring Push 4"]


def test_dedup_keeps_first_click_of_each_second(spark):
    rows = [
        (1, "AD1", "1.1.1.1", "mobile", ts("2026-03-10 10:00:00.100"), None, "ua"),
        (2, "AD1", "1.1.1.1", "mobile", ts("2026-03-10 10:00:00.900"), None, "ua"),
        (3, "AD1", "1.1.1.1", "mobile", ts("2026-03-10 10:00:01.000"), None, "ua"),
    ]
    staged = cleaning.stage_clicks(clicks_df(spark, rows), AS_OF)
    kept = cleaning.dedup_clicks(staged)
    assert sorted(r.click_id for r in kept.collect()) == [1, 3]
    again = cleaning.dedup_clicks(kept)
    assert sorted(r.click_id for r in again.collect()) == [1, 3]


def test_dedup_groups_null_keys_together(spark):
    rows = [
        (1, None, None, "mobile", ts("2026-03-10 10:00:00.200"), None, "ua"),
        (2, None, None, "mobile", ts("2026-03-10 10:00:00.100"), None, "ua"),
    ]
    kept = cleaning.dedup_clicks(cleaning.stage_clicks(clicks_df(spark, rows), AS_OF))
    assert [r.click_id for r in kept.collect()] == [2]


def test_trailing_counts_cross_midnight(spark):
    rows = [
        (1, "AD1", "1.1.1.1", "m", ts("2026-03-10 23:58:00"), None, None),
        (2, "AD1", "1.1.1.1", "m", ts("2026-03-10 23:58:00"), None, None),
        (3, "AD1", "1.1.1.1", "m", ts("2026-03-11 00:03:00"), None, None),
        (4, "AD1", "1.1.1.1", "m", ts("2026-03-11 00:03:01"), None, None),
    ]
    got = {r.click_id: r.cnt_5min for r in signals.trailing_click_count(clicks_df(spark, rows)).collect()}
    assert got == {1: 2, 2: 2, 3: 3, 4: 2}


def test_trailing_counts_across_hour_boundary(spark):
    rows = [
        (1, "AD1", "1.1.1.1", "m", ts("2026-03-10 09:56:00"), None, None),
        (2, "AD1", "1.1.1.1", "m", ts("2026-03-10 09:59:59"), None, None),
        (3, "AD1", "1.1.1.1", "m", ts("2026-03-10 10:00:00"), None, None),
        (4, "AD1", "1.1.1.1", "m", ts("2026-03-10 10:01:00"), None, None),
    ]
    got = {r.click_id: r.cnt_5min for r in signals.trailing_click_count(clicks_df(spark, rows)).collect()}
    assert got == {1: 1, 2: 2, 3: 3, 4: 4}


def test_rule_total_multiplies_by_performance_rows(spark):
    rows = [(i, "AD1", "9.9.9.9", "mobile", ts("2026-03-10 10:00:00") + dt.timedelta(minutes=i), None, None) for i in range(11)]
    perf = spark.createDataFrame(
        [(i, "AD1", dt.date(2026, 3, 1) + dt.timedelta(days=i), 100, 10, None, 1, None, None, False) for i in range(30)],
        schema_of("ad_performance"),
    )
    hit = rules.fraud_rules(clicks_df(spark, rows), perf, AS_OF).first()
    assert (hit.total_clicks_ip, hit.n_clicks, hit.reason_ip, hit.suspicious_ctr) == (330, 11, "High IP usage", 0)


def test_rule_counts_ignore_null_ip(spark):
    rows = [(i, "AD1", None, "mobile", ts("2026-03-31 23:59:30"), None, None) for i in range(12)]
    perf = spark.createDataFrame([], schema_of("ad_performance"))
    hits = rules.rule_groups(clicks_df(spark, rows), perf, AS_OF).first()
    assert hits.reason_ip is None and hits.reason_burst is None and hits.suspicious_ctr is None


def test_hourly_series_fills_empty_hours(spark):
    sus = spark.createDataFrame(
        [(1, "AD1", "1.1.1.1", "m", ts("2026-03-10 01:10:00")), (2, "AD1", "1.1.1.1", "m", ts("2026-03-10 03:20:00"))],
        "click_id BIGINT, ad_id STRING, ip_address STRING, device_type STRING, click_time TIMESTAMP",
    )
    got = [(r.hour.hour, r.sus_clicks_per_hour) for r in rules.suspect_clicks_hourly(sus).orderBy("hour").collect()]
    assert got == [(1, 1), (2, 0), (3, 1)]
    assert rules.suspect_clicks_hourly(sus.limit(0)).count() == 0


def test_rapid_multi_ad_boundary(spark):
    base = ts("2026-03-10 10:00:00")
    rows = []
    for i, span in enumerate([dt.timedelta(minutes=9, seconds=59), dt.timedelta(minutes=10), dt.timedelta(minutes=1)]):
        ip = f"10.0.0.{i}"
        n_ads = 4 if i < 2 else 3
        for a in range(n_ads):
            rows.append((len(rows), f"AD{a}", ip, base + span * (a / (n_ads - 1)), None))
    conns = spark.createDataFrame(rows, schema_of("ad_connections"))
    assert [r.ip_address for r in reports.rapid_multi_ad_ips(conns).collect()] == ["10.0.0.0"]


def test_nearest_report_prefers_earlier_date_on_ties(spark):
    daily = spark.createDataFrame([("AD1", dt.date(2026, 3, 7), 5), ("AD2", dt.date(2026, 3, 7), 1)], "ad_id STRING, as_of_date DATE, clicks_day BIGINT")
    perf = spark.createDataFrame(
        [(10, "AD1", dt.date(2026, 3, 8), 1, 1, None, 0, None, None, None), (11, "AD1", dt.date(2026, 3, 6), 1, 1, None, 0, None, None, None)],
        schema_of("ad_performance"),
    )
    got = {r.ad_id: (r.perf_id, r.date) for r in datasets.join_nearest_day(daily, perf).collect()}
    assert got == {"AD1": (11, dt.date(2026, 3, 6)), "AD2": (None, None)}


def four_scores(spark):
    return spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score DOUBLE, label INT")


def test_ring_scores_of_separate_rings(spark):
    from clickguard.operators import identity

    # Two made-up rings of three IPs each plus one unlabelled IP.
    comms = spark.createDataFrame(
        [("ip:1", 0), ("ip:2", 0), ("ip:3", 0), ("ip:4", 1), ("ip:5", 1), ("ip:6", 1), ("ip:7", 1), ("email:x", 0)],
        "node STRING, community BIGINT",
    )
    enriched = spark.createDataFrame(
        [(1, 5), (2, 5), (3, 5), (4, 9), (5, 9), (6, 9), (7, 0)], "ip BIGINT, fraud_cluster_id INT"
    )
    got = {r.community: r for r in identity.ring_scores(comms, enriched).collect()}
    assert (got[0].ip_nodes, got[0].ring_ips, got[0].top_ring, got[0].purity, got[0].ring_recall) == (3, 3, 5, 1.0, 1.0)
    assert (got[1].ip_nodes, got[1].ring_ips, got[1].top_ring, got[1].purity) == (4, 3, 9, 1.0)


def test_feature_slots_follow_code_point_order_and_unseen_is_zero(spark):
    cols = ", ".join(f"{c} DOUBLE" for c in datasets.NUMERIC_FEATURES)
    fit_rows = spark.createDataFrame(
        [("AD1", dt.date(2026, 3, 1), *[1.0] * 7, "b", 0), ("AD2", dt.date(2026, 3, 1), *[2.0] * 7, "", 1),
         ("AD3", dt.date(2026, 3, 1), *[3.0] * 7, "a", 0)],
        f"ad_id STRING, as_of_date DATE, {cols}, category_norm STRING, label INT",
    )
    model = datasets.feature_encoder().fit(fit_rows)
    new = spark.createDataFrame(
        [("AD4", dt.date(2026, 3, 2), *[4.0] * 7, "a", 0), ("AD5", dt.date(2026, 3, 2), *[5.0] * 7, "zzz", 0)],
        f"ad_id STRING, as_of_date DATE, {cols}, category_norm STRING, label INT",
    )
    got = {r.ad_id: r.features for r in datasets.encode_features(new, model).collect()}
    assert got["AD4"] == [0.0, 1.0, 0.0] + [4.0] * 7
    assert got["AD5"] == [0.0, 0.0, 0.0] + [5.0] * 7
