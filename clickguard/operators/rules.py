"""Explainable fraud rules over raw clicks and the suspect reports built on them."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.columns import BROADCAST_IP, IMPOSSIBLE_IP
from clickguard.session import as_timestamp, ts_lit


def ip_activity(clicks: DataFrame) -> DataFrame:
    """All-time clicks per IP text as stored; NULL is one group."""
    return clicks.groupBy("ip_address").agg(F.count("*").alias("total_clicks"))


def recent_window(as_of, before: _dt.timedelta, bounded: bool):
    """``click_time >= as_of - before``; with ``bounded`` also ``<= as_of``, so future-dated clicks drop out."""
    cond = F.col("click_time") >= ts_lit(as_timestamp(as_of) - before)
    return cond & (F.col("click_time") <= ts_lit(as_of)) if bounded else cond


def recent_bursts(clicks: DataFrame, as_of, minutes: int = 1, bounded: bool = False) -> DataFrame:
    """Clicks per (ad, IP) at or after ``as_of - minutes``; no upper bound unless ``bounded``."""
    return (
        clicks.filter(recent_window(as_of, _dt.timedelta(minutes=minutes), bounded))
        .groupBy("ad_id", "ip_address")
        .agg(F.count("*").alias("clicks_in_minute"))
    )


def ctr_flags(perf: DataFrame, limit: float = 0.5) -> DataFrame:
    """1 per performance row whose ctr exceeds ``limit``, else 0."""
    return perf.select(
        "perf_id", "ad_id", F.coalesce((F.col("ctr") > F.lit(limit)).cast("int"), F.lit(0)).alias("suspicious_ctr")
    )


def rule_groups(clicks: DataFrame, perf: DataFrame, as_of, ctr_limit: float = 0.5) -> DataFrame:
    """(ad, IP, device) groups with every measure the rules look at.

    Clicks are scanned once and reduced to groups (map-side partial
    aggregation absorbs hot IPs and ads).  The per-IP totals and per-(ad, IP)
    recent counts are window sums over those groups: one shuffle by IP serves
    both windows, and a window partition holds one IP's distinct (ad, device)
    groups, not its clicks.  Performance rows are first reduced to one row per
    ad, so that join never multiplies groups.
    """
    since = as_timestamp(as_of) - _dt.timedelta(minutes=1)
    groups = clicks.groupBy("ad_id", "ip_address", "device_type").agg(
        F.count("*").alias("n_clicks"),
        F.count_if(F.col("click_time") >= ts_lit(since)).alias("_recent"),
    )
    # Groups without an IP have no totals; spread, they don't meet in one task.
    groups = groups.withColumn("_spread", F.when(F.col("ip_address").isNull(), F.xxhash64("ad_id", "device_type")))
    ip_total = F.sum("n_clicks").over(Window.partitionBy("ip_address", "_spread"))
    pair_recent = F.sum("_recent").over(Window.partitionBy("ip_address", "_spread", "ad_id"))
    measured = groups.select(
        "*",
        F.when(F.col("ip_address").isNotNull(), ip_total).alias("_ip_total"),
        F.when(F.col("ip_address").isNotNull() & F.col("ad_id").isNotNull(), pair_recent).alias("_burst"),
    )
    per_ad = perf.groupBy("ad_id").agg(
        F.count("*").alias("_perf_rows"),
        F.max(F.coalesce((F.col("ctr") > F.lit(ctr_limit)).cast("int"), F.lit(0))).alias("_ctr_any"),
    )
    return (
        measured.join(per_ad, "ad_id", "left")
        .select(
            "ad_id",
            "ip_address",
            "device_type",
            "n_clicks",
            (F.col("n_clicks") * F.greatest(F.coalesce("_perf_rows", F.lit(0)), F.lit(1))).alias("total_clicks_ip"),
            F.col("_ctr_any").cast("int").alias("suspicious_ctr"),
            F.when(F.col("_ip_total") > 10, F.lit("High IP usage")).alias("reason_ip"),
            F.when(F.col("_burst") > 5, F.lit("Burst clicks")).alias("reason_burst"),
            F.when(F.col("device_type").isNull(), F.lit("Missing device info")).alias("reason_missing_device"),
            F.when(F.col("ip_address") == IMPOSSIBLE_IP, F.lit("Invalid IP")).alias("reason_invalid_ip"),
            F.when(F.col("ip_address") == BROADCAST_IP, F.lit("Edge IP")).alias("reason_edge_ip"),
        )
    )


def fraud_rules(clicks: DataFrame, perf: DataFrame, as_of) -> DataFrame:
    """Groups that trip any of the five rules, largest ``total_clicks_ip`` first."""
    g = rule_groups(clicks, perf, as_of)
    keep = (
        F.col("reason_ip").isNotNull()
        | F.col("reason_burst").isNotNull()
        | F.col("reason_missing_device").isNotNull()
        | F.col("reason_invalid_ip").isNotNull()
        | F.coalesce(F.col("suspicious_ctr") == 1, F.lit(False))
    )
    return g.filter(keep).drop("reason_edge_ip")


def fraud_rules_preview(clicks: DataFrame, perf: DataFrame, as_of, n: int = 20) -> DataFrame:
    """The preview variant: the broadcast address is an 'Edge IP' reason; top ``n`` groups."""
    g = rule_groups(clicks, perf, as_of)
    keep = (
        F.col("reason_ip").isNotNull()
        | F.col("reason_burst").isNotNull()
        | F.col("reason_missing_device").isNotNull()
        | F.col("reason_edge_ip").isNotNull()
        | F.coalesce(F.col("suspicious_ctr") == 1, F.lit(False))
    )
    return (
        g.filter(keep)
        .drop("reason_invalid_ip")
        .orderBy(
            F.col("total_clicks_ip").desc(),
            F.col("ad_id").asc_nulls_first(),
            F.col("ip_address").asc_nulls_first(),
            F.col("device_type").asc_nulls_first(),
        )
        .limit(n)
    )


def suspect_clicks(clicks: DataFrame, hits: DataFrame) -> DataFrame:
    """Every timed click from an IP that appears in the rule hits (semi join)."""
    ips = hits.select("ip_address").filter(F.col("ip_address").isNotNull()).distinct()
    return (
        clicks.filter(F.col("click_time").isNotNull())
        .join(ips, "ip_address", "left_semi")
        .select("click_id", "ad_id", "ip_address", "device_type", "click_time")
    )


def top_by_sum(hits: DataFrame, key: str, n: int) -> DataFrame:
    """Keys with the largest summed ``total_clicks_ip``; ties to the smaller key."""
    return (
        hits.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.sum("total_clicks_ip").cast("bigint").alias("total_clicks_ip"))
        .orderBy(F.col("total_clicks_ip").desc(), F.col(key).asc())
        .limit(n)
    )


def suspect_clicks_hourly(suspects: DataFrame) -> DataFrame:
    """Suspect clicks per UTC hour from the first to the last hour; empty hours are 0.

    The hour grid is generated from the two end points with ``sequence``; its
    length is bounded by the time span of the data, not by its row count.
    """
    hourly = suspects.groupBy(F.date_trunc("hour", "click_time").alias("hour")).agg(
        F.count("*").alias("sus_clicks_per_hour")
    )
    bounds = hourly.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi")).filter(F.col("lo").isNotNull())
    grid = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return grid.join(hourly, "hour", "left").select(
        "hour", F.coalesce("sus_clicks_per_hour", F.lit(0)).cast("bigint").alias("sus_clicks_per_hour")
    )
