"""Operators equal their brute-force forms and do not depend on partitioning."""

from __future__ import annotations

import datetime as dt

import numpy as np
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from clickguard.operators import cleaning, datasets, features, signals
from clickguard.operators.ordering import global_rank
from clickguard.operators.quantiles import group_quantiles
from clickguard.sources.tables import read_table, schema_of

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
BASE = dt.datetime(2026, 3, 10, 23, 50)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "hot"]), st.integers(-50, 50)), min_size=1, max_size=60),
       st.sampled_from([0.0, 0.25, 0.5, 0.9, 0.98, 1.0]))
def test_group_quantiles_match_numpy(spark, rows, q):
    rows = [(g, float(v)) for g, v in rows] + [("hot", float(v)) for v in range(40)]
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE").repartition(3)
    got = {r.g: r.x for r in group_quantiles(df, ["g"], "v", {"x": q}).collect()}
    for g in {r[0] for r in rows}:
        vals = np.array([v for k, v in rows if k == g], dtype=float)
        assert abs(got[g] - np.percentile(vals, q * 100)) < 1e-9


@SETTINGS
@given(st.lists(st.integers(0, 20), min_size=1, max_size=80))
def test_global_rank_is_a_permutation_in_order(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id INT, v INT").repartition(4)
    ranked = global_rank(df, [F.col("v"), F.col("id")], "r").collect()
    expect = sorted(range(len(values)), key=lambda i: (values[i], i))
    assert [r.id for r in sorted(ranked, key=lambda r: r.r)] == expect
    assert sorted(r.r for r in ranked) == list(range(1, len(values) + 1))


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from(["AD1", "AD2"]), st.sampled_from(["1.1.1.1", "2.2.2.2"]), st.integers(0, 1200)), min_size=1, max_size=50))
def test_trailing_counts_equal_brute_force(spark, rows):
    data = [(i, ad, ip, None, BASE + dt.timedelta(seconds=s), None, None) for i, (ad, ip, s) in enumerate(rows)]
    clicks = spark.createDataFrame(data, schema_of("raw_clicks")).repartition(3)
    got = {r.click_id: r.cnt_5min for r in signals.trailing_click_count(clicks).collect()}
    for i, (ad, ip, s) in enumerate(rows):
        want = sum(1 for a2, i2, s2 in rows if a2 == ad and i2 == ip and s - 300 <= s2 <= s)
        assert got[i] == want


@SETTINGS
@given(st.lists(st.integers(0, 40), min_size=0, max_size=8), st.lists(st.integers(0, 40), min_size=1, max_size=8))
def test_nearest_day_equals_ranking_all_pairs(spark, report_days, click_days):
    d0 = dt.date(2026, 3, 1)
    perf = spark.createDataFrame(
        [(i, "AD1", d0 + dt.timedelta(days=d), 1, 1, None, 0, None, None, None) for i, d in enumerate(report_days)],
        schema_of("ad_performance"),
    )
    daily = spark.createDataFrame([("AD1", d0 + dt.timedelta(days=d), 1) for d in sorted(set(click_days))], "ad_id STRING, as_of_date DATE, clicks_day BIGINT")
    got = {r.as_of_date: r.perf_id for r in datasets.join_nearest_day(daily, perf).collect()}
    for d in set(click_days):
        cands = sorted((abs(r - d), r, i) for i, r in enumerate(report_days))
        assert got[d0 + dt.timedelta(days=d)] == (cands[0][2] if cands else None)


def test_ip_features_equal_the_literal_join(spark, sf_small):
    """The weighted form equals aggregating the real many-to-many join (small tables only)."""
    clicks = cleaning.clean_clicks(read_table(spark, sf_small, "raw_clicks"))
    perf = read_table(spark, sf_small, "ad_performance")
    conns = cleaning.clean_connections(read_table(spark, sf_small, "ad_connections"))
    fast = {r.ip_address: r for r in features.ip_risk_measures(clicks, perf, conns).collect()}
    from clickguard.functions.columns import email_risk

    joined = (
        clicks.filter(F.col("ip_address").isNotNull())
        .join(perf.select("ad_id", F.col("clicks").alias("pc"), F.col("conversions").alias("pv")), "ad_id")
        .join(conns.select("ad_id", F.col("email").alias("ce")), "ad_id")
    )
    w = Window.partitionBy("ip_address").orderBy("click_time")
    gaps = joined.withColumn("_g", F.unix_micros("click_time") - F.lag(F.unix_micros("click_time")).over(w))
    slow = gaps.groupBy("ip_address").agg(
        F.sum("pc").alias("tc"), F.sum("pv").alias("tv"), (F.avg("_g") / 1e6).alias("gap"),
        F.count_distinct("device_type").alias("dev"), F.avg(email_risk("ce")).alias("risk"),
    ).collect()
    assert len(slow) == len(fast)
    for r in slow:
        f = fast[r.ip_address]
        assert (f.total_clicks, f.total_conversions, f.unique_devices_per_ip) == (r.tc or 0, r.tv or 0, r.dev)
        assert (f.avg_time_between_clicks_sec is None) == (r.gap is None)
        if r.gap is not None:
            assert abs(f.avg_time_between_clicks_sec - r.gap) < 1e-6
        assert abs(f.avg_email_risk_score - r.risk) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, sf_small):
    raw = read_table(spark, sf_small, "raw_clicks")
    perf = read_table(spark, sf_small, "ad_performance")
    one = signals.fraud_signals(raw.coalesce(1), perf, "2026-04-01 00:00:00").collect()
    many = signals.fraud_signals(raw.repartition(7, "click_id"), perf.repartition(5), "2026-04-01 00:00:00").collect()
    assert sorted(map(tuple, one)) == sorted(map(tuple, many))


def test_stratified_split_laws(spark, sf_small):
    from clickguard.plans.context import JobContext
    from clickguard.plans.jobs import training_rows

    rows = training_rows(JobContext(spark, sf_small))
    a = {(r.ad_id, r.as_of_date): r.split for r in datasets.stratified_split(rows).collect()}
    b = {(r.ad_id, r.as_of_date): r.split for r in datasets.stratified_split(rows.repartition(9)).collect()}
    assert a == b
    labels = {(r.ad_id, r.as_of_date): r.label for r in rows.collect()}
    for lab in (0, 1):
        keys = [k for k, v in labels.items() if v == lab]
        n_test = sum(1 for k in keys if a[k] == "test")
        assert abs(n_test - 0.25 * len(keys)) <= 1
    grouped = datasets.stratified_split(rows, group="ad_id").collect()
    sides = {}
    for r in grouped:
        sides.setdefault(r.ad_id, set()).add(r.split)
    assert all(len(s) == 1 for s in sides.values())
    for lab in (0, 1):
        part = [r for r in grouped if r.label == lab]
        share = sum(r.split == "test" for r in part) / len(part)
        assert abs(share - 0.25) <= 0.05


def test_approximate_distinct_ips_stay_within_bounds(spark, sf_mid):
    from clickguard.plans import jobs

    approx = {(r.ad_id, r.as_of_date): (r.approx_unique_ips, r.clicks) for r in jobs.approx_unique_ips_per_ad_day(spark, sf_mid).collect()}
    raw = read_table(spark, sf_mid, "raw_clicks").filter("ad_id IS NOT NULL AND ip_address IS NOT NULL AND click_time IS NOT NULL")
    exact = raw.groupBy("ad_id", F.to_date("click_time").alias("d")).agg(
        F.count_distinct("ip_address").alias("u"), F.count("*").alias("n")
    ).collect()
    assert len(exact) == len(approx)
    close = 0
    for r in exact:
        est, n = approx[(r.ad_id, r.d)]
        assert n == r.n
        assert abs(est - r.u) <= 0.15 * r.u + 1
        close += abs(est - r.u) <= 0.05 * r.u + 1
    assert close >= 0.99 * len(exact)


def test_approximate_gap_quantiles_rank_within_one_percent(spark, sf_mid):
    import bisect

    from clickguard.plans import jobs

    got = {r.ad_id: r for r in jobs.approx_click_gap_quantiles(spark, sf_mid).collect()}
    gaps = features.click_gaps(read_table(spark, sf_mid, "raw_clicks")).collect()
    per_ad = {}
    for g in gaps:
        per_ad.setdefault(g.ad_id, []).append(g.gap)
    assert set(per_ad) == set(got)
    for ad, values in per_ad.items():
        values.sort()
        n = len(values)
        assert got[ad].gaps == n
        slack = max(1, 0.01 * n)
        for q, est in ((0.5, got[ad].p50), (0.9, got[ad].p90)):
            lo, hi = bisect.bisect_left(values, est), bisect.bisect_right(values, est) - 1
            target = q * (n - 1)
            assert lo <= hi and (lo - slack <= target <= hi + slack), (ad, q, est)
