"""Reach, reputation, blocklist, alarm and ingest jobs against plain versions of their rules."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

from pyspark.sql import functions as F

from clickguard.functions.columns import is_valid_ipv4
from clickguard.operators import alarms, cleaning, reach, reputation
from clickguard.operators.identity import RAW_LOAD_COLUMNS
from clickguard.plans import jobs
from clickguard.plans.context import JobContext
from clickguard.sources.tables import read_table

AS_OF = "2026-04-01 00:00:00"


def test_reach_estimates_stay_close_to_exact_counts(spark, sf_mid, out_dir):
    found = {(r.campaign_name, r.date): r for r in jobs.campaign_reach(spark, sf_mid, out=out_dir).collect()}
    staged = cleaning.stage_clicks(read_table(spark, sf_mid, "raw_clicks"), AS_OF).where("ip_inet is not null and click_ts is not null")
    ads = cleaning.ads_view(read_table(spark, sf_mid, "ads")).where("campaign_name is not null")
    days = defaultdict(list)
    for r in staged.join(ads.select("ad_id", "campaign_name"), "ad_id").select("campaign_name", "ip_inet", F.to_date("click_ts").alias("day")).collect():
        if r.day < dt.date(2026, 4, 1):
            days[r.campaign_name, r.day].append(r.ip_inet)
    wanted = {(name, day + dt.timedelta(n)) for name, day in days for n in range(28) if day + dt.timedelta(n) < dt.date(2026, 4, 1)}
    assert set(found) == wanted
    misses = 0
    for (name, day), r in found.items():
        assert r.clicks == len(days.get((name, day), []))
        for length, estimate in ((1, r.reach_1d), (7, r.reach_7d), (28, r.reach_28d)):
            exact = len({ip for n in range(length) for ip in days.get((name, day - dt.timedelta(n)), [])})
            assert abs(estimate - exact) <= 0.15 * exact + 1
            misses += abs(estimate - exact) > 0.05 * exact + 1
    assert misses <= 0.01 * 3 * len(found)


def test_reach_adds_a_day_without_earlier_clicks(spark, sf_small, out_dir):
    whole = jobs.campaign_reach(spark, sf_small, out=f"{out_dir}/whole").collect()
    jobs.campaign_reach(spark, sf_small, out=f"{out_dir}/parts")
    again = jobs.campaign_reach(spark, sf_small, since="2026-03-31", out=f"{out_dir}/parts").collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, whole))
    daily = JobContext(spark, sf_small, f"{out_dir}/parts").store.read("features", "campaign_reach", jobs.REACH_SCHEMA)
    week = {r.campaign_name: r.reach for r in reach.reach_between(daily, "2026-03-25", "2026-03-31").collect()}
    assert week == {r.campaign_name: r.reach_7d for r in whole if r.date == dt.date(2026, 3, 31) and r.campaign_name in week}


def test_blocklist_follows_unbroken_suspicion(spark):
    """Snapshots of days 1, 2, 4 and 5; today is day 6, whose earlier snapshot doesn't count."""
    suspected = {"1.0.0.1": [1, 4, 5], "1.0.0.2": [1, 2, 4, 5], "1.0.0.3": [1, 2], "1.0.0.4": [5], "not-an-ip": [5], "1.0.0.6": [6]}
    rows = [(dt.date(2026, 3, day), ip, day in days) for ip, days in suspected.items() for day in (1, 2, 4, 5, 6)]
    snapshots = spark.createDataFrame(rows, "snapshot_date date, ip_address string, fraud_suspected boolean")
    now = [("1.0.0.1", 3, True), ("1.0.0.2", 2, True), ("1.0.0.3", 2, True), ("1.0.0.4", 1, False), ("1.0.0.5", 2, True), ("1.0.0.6", 0, None), (None, 3, True)]
    risk = spark.createDataFrame(now, "ip_address string, fraud_risk_score int, fraud_suspected boolean")
    today = dt.date(2026, 3, 6)

    def listed(earlier):
        return {tuple(r) for r in reputation.blocklist(risk, earlier, F.lit(today), is_valid_ipv4("ip_address")).collect()}

    assert listed(snapshots) == {
        ("1.0.0.1", "kept", dt.date(2026, 3, 4), 3), ("1.0.0.2", "kept", dt.date(2026, 3, 1), 2), ("1.0.0.3", "added", today, 2),
        ("1.0.0.4", "removed", dt.date(2026, 3, 5), 1), ("1.0.0.5", "added", today, 2),
    }
    assert {r[1] for r in listed(snapshots.limit(0))} == {"added"}


def test_blocklist_job_can_run_again(spark, sf_small, out_dir):
    first = jobs.publish_ip_blocklist(spark, sf_small, out=out_dir).collect()
    assert sorted(map(tuple, jobs.publish_ip_blocklist(spark, sf_small, out=out_dir).collect())) == sorted(map(tuple, first))


def alarms_of(times: list[dt.datetime], end: dt.datetime) -> list[tuple]:
    counts = defaultdict(int)
    for t in times:
        counts[t.replace(minute=0, second=0, microsecond=0)] += 1
    found, total, week = [], 0.0, dt.timedelta(days=7)
    for n in range(168):
        hour = end - week + dt.timedelta(hours=n)
        x, m = counts[hour], sum(counts[hour - k * week] for k in (1, 2, 3)) / 3
        if total == 0:
            started, clicks, expected = hour, 0, 0.0
        total = max(0.0, total + (x - m) / math.sqrt(max(m, 1)) - 0.5)
        clicks, expected = clicks + x, expected + m
        if total > 10:
            found.append((hour, started, clicks, round(expected, 6)))
            total = 0.0
    return found


def test_alarms_equal_a_walk_over_the_hours(spark):
    rng, end = random.Random(8), dt.datetime(2026, 4, 1)
    clicks = []
    for ad in range(6):
        clicks += [(f"AD{ad}", end - dt.timedelta(hours=rng.uniform(-5, 800))) for _ in range(rng.choice([0, 300, 2000]))]
        burst = rng.randrange(168)
        clicks += [(f"AD{ad}", end - dt.timedelta(hours=burst + rng.random() * 4)) for _ in range(rng.choice([9, 40]))]
    clicks += [("ten", end - dt.timedelta(minutes=30))] * 10 + [("eleven", end - dt.timedelta(minutes=30))] * 11
    rows = spark.createDataFrame([*clicks, (None, end), ("AD1", None)], "ad_id string, click_time timestamp")
    found = alarms.suspect_click_alarms(rows, "2026-04-01 00:40:00").collect()
    wanted = [(ad, *alarm) for ad in {c[0] for c in clicks} for alarm in alarms_of([t for a, t in clicks if a == ad], end)]
    assert sorted((*r[:4], round(r[4], 6)) for r in found) == sorted(wanted)
    assert {"eleven"} <= {w[0] for w in wanted} and "ten" not in {w[0] for w in wanted}


def test_enriched_log_loads_like_the_plain_one(spark, sf_small, out_dir):
    enriched = read_table(spark, sf_small, "enriched_clicks")
    plain = read_table(spark, sf_small, "source_clicks").columns
    enriched.select(plain).write.parquet(f"{out_dir}/source_clicks.parquet")
    one = jobs.ingest_source_clicks(spark, out_dir, out=f"{out_dir}/a")
    two = jobs.ingest_enriched_clicks(spark, sf_small, out=f"{out_dir}/b")
    shared = [c for c in RAW_LOAD_COLUMNS if c not in ("click_id", "ad_id")]
    assert one.select(shared).exceptAll(two.select(shared)).isEmpty() and one.count() == two.count()
    own = [c for c in enriched.columns if c not in (*RAW_LOAD_COLUMNS, "ip", "device")] + ["ad_id"]
    assert enriched.select(own).exceptAll(two.select(own)).isEmpty()
    assert two.select("click_id").distinct().count() == two.count()


def test_enriched_text_keeps_referrer_and_agent(spark, sf_small, out_dir):
    log = read_table(spark, sf_small, "enriched_clicks").limit(50).withColumns({"user_agent": F.lit("curl"), "referrer_url": F.lit(" a.test ")})
    log.select(*reversed(log.columns)).coalesce(1).write.option("header", True).csv(f"{out_dir}/log")
    jobs.ingest_enriched_clicks(spark, sf_small, out=out_dir)
    loaded = jobs.ingest_enriched_clicks(spark, sf_small, out=out_dir, source_path=f"{out_dir}/log", source_format="csv")
    assert {(r.user_agent, r.referrer_url.strip()) for r in loaded.collect()} == {("curl", "a.test")}
    table = JobContext(spark, sf_small, out_dir).store.read("raw", "clicks_loaded")
    assert table.select(RAW_LOAD_COLUMNS).count() == read_table(spark, sf_small, "enriched_clicks").count() + 50
