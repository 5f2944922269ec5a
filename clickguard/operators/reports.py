"""Campaign reports and dashboard views over the clean tables and the per-IP risk table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.functions.columns import percent, ratio_decimal, round_half_up
from clickguard.session import as_timestamp


def _campaign_perf(ads: DataFrame, perf: DataFrame) -> DataFrame:
    # One row per ad id on the ads side; reduce performance to (ad, ...) rows first.
    return ads.select("ad_id", "campaign_name").join(perf, "ad_id", "inner")


def campaign_daily_ctr(ads: DataFrame, perf: DataFrame) -> DataFrame:
    """Impressions, clicks and the ratio of the sums per campaign and day."""
    per_ad_day = perf.groupBy("ad_id", "date").agg(
        F.sum("impressions").alias("_imp"), F.sum("clicks").alias("_clk")
    )
    g = _campaign_perf(ads, per_ad_day).groupBy("campaign_name", "date").agg(
        F.sum("_imp").cast("bigint").alias("total_impressions"),
        F.sum("_clk").cast("bigint").alias("total_clicks"),
    )
    return g.withColumn(
        "ctr",
        F.when(F.col("total_impressions") != 0, ratio_decimal("total_clicks", "total_impressions", 4)),
    )


def campaign_fraud_rate(ads: DataFrame, perf: DataFrame) -> DataFrame:
    """Percent of a campaign's performance rows marked fraud (NULL is not fraud)."""
    per_ad = perf.groupBy("ad_id").agg(
        F.count_if(F.col("fraud")).alias("_f"), F.count("*").alias("_n")
    )
    g = _campaign_perf(ads, per_ad).groupBy("campaign_name").agg(F.sum("_f").alias("_f"), F.sum("_n").alias("_n"))
    return g.select("campaign_name", percent("_f", "_n").alias("fraud_rate_pct"))


def conversion_funnel(ads: DataFrame, perf: DataFrame) -> DataFrame:
    """Clicks, conversions and the conversion percentage per campaign."""
    per_ad = perf.groupBy("ad_id").agg(F.sum("clicks").alias("_c"), F.sum("conversions").alias("_v"))
    g = _campaign_perf(ads, per_ad).groupBy("campaign_name").agg(
        F.sum("_c").cast("bigint").alias("total_clicks"), F.sum("_v").cast("bigint").alias("total_conversions")
    )
    return g.withColumn(
        "conversion_rate_pct",
        F.when(F.col("total_clicks") != 0, percent("total_conversions", "total_clicks")),
    )


def campaign_bounce_rate(ads: DataFrame, perf: DataFrame) -> DataFrame:
    """100 x the plain mean bounce rate of a campaign's reports, 2 places."""
    per_ad = perf.groupBy("ad_id").agg(F.sum("bounce_rate").alias("_s"), F.count("bounce_rate").alias("_k"))
    g = _campaign_perf(ads, per_ad).groupBy("campaign_name").agg(F.sum("_s").alias("_s"), F.sum("_k").alias("_k"))
    # Rates have four places: both sides are whole numbers, and the result is rounded once.
    return g.select("campaign_name", ratio_decimal(F.col("_s") * 10_000, F.col("_k") * 100, 2).alias("avg_bounce_rate_pct"))


def top_click_ips(clicks: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` busiest IP texts with their distinct ads; ties to the smaller IP, NULL last."""
    return (
        clicks.groupBy("ip_address")
        .agg(F.count("*").alias("total_clicks"), F.count_distinct("ad_id").alias("ads_clicked"))
        .orderBy(F.col("total_clicks").desc(), F.col("ip_address").asc_nulls_last())
        .limit(n)
    )


def rapid_multi_ad_ips(conns: DataFrame, min_ads: int = 3, minutes: float = 10) -> DataFrame:
    """IPs with more than ``min_ads`` ads whose whole sign-up history spans under ``minutes``."""
    g = conns.groupBy("ip_address").agg(
        F.count_distinct("ad_id").alias("ads_clicked"),
        F.min("connection_datetime").alias("first_seen"),
        F.max("connection_datetime").alias("last_seen"),
    )
    span = (F.unix_micros("last_seen") - F.unix_micros("first_seen")) / F.lit(60_000_000.0)
    return g.withColumn("minutes_span", span).filter(
        (F.col("ads_clicked") > min_ads) & (F.col("minutes_span") < minutes)
    )


def daily_fraud_summary(risk: DataFrame, as_of) -> DataFrame:
    """One row: snapshot date, IPs, suspected IPs, their percentage and the mean score."""
    g = risk.agg(
        F.count("*").alias("total_ips"),
        F.count_if(F.col("fraud_suspected")).alias("suspected_ips"),
        F.avg("fraud_risk_score").alias("avg_risk_score"),
    )
    return g.select(
        F.lit(as_timestamp(as_of).date()).alias("snapshot_date"),
        "total_ips",
        "suspected_ips",
        percent("suspected_ips", "total_ips").alias("suspected_ips_pct"),
        "avg_risk_score",
    )


HIGH_RISK_COLUMNS = [
    "ip_address", "total_clicks", "total_conversions", "click_to_conv_ratio",
    "avg_time_between_clicks_sec", "unique_devices_per_ip", "avg_email_risk_score",
    "fraud_risk_score", "fraud_suspected",
]


def high_risk_ips(risk: DataFrame) -> DataFrame:
    """Suspected IPs, highest score first, then most clicks, then IP."""
    return (
        risk.filter(F.col("fraud_suspected"))
        .select(*HIGH_RISK_COLUMNS)
        .orderBy(F.col("fraud_risk_score").desc(), F.col("total_clicks").desc(), F.col("ip_address"))
    )


def high_risk_device_distribution(risk: DataFrame, clicks: DataFrame) -> DataFrame:
    """Raw clicks per (suspected IP, stored device label)."""
    suspected = risk.filter(F.col("fraud_suspected")).select("ip_address")
    return (
        clicks.join(suspected, "ip_address", "left_semi")
        .groupBy("ip_address", "device_type")
        .agg(F.count("*").alias("clicks_from_device"))
    )


def fraud_trend(snapshots: DataFrame) -> DataFrame:
    """Mean score and suspected IPs per stored snapshot date."""
    return snapshots.groupBy("snapshot_date").agg(
        F.avg("fraud_risk_score").alias("avg_risk_score"),
        F.count_if(F.col("fraud_suspected")).alias("suspected_ips"),
    )


def campaign_fraud_impact(ads: DataFrame, clicks: DataFrame, risk: DataFrame) -> DataFrame:
    """Per campaign: distinct IPs, suspected click rows and their share, distinct suspected IPs.

    Clicks are first reduced to (ad, IP) pair counts, so the joins carry pairs
    rather than raw rows.
    """
    pairs = clicks.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull()).groupBy(
        "ad_id", "ip_address"
    ).agg(F.count("*").alias("_rows"))
    joined = (
        ads.select("ad_id", "campaign_name")
        .join(pairs, "ad_id", "inner")
        .join(risk.select("ip_address", "fraud_suspected"), "ip_address", "inner")
    )
    g = joined.groupBy("campaign_name").agg(
        F.count_distinct("ip_address").alias("unique_ips"),
        F.sum(F.when(F.col("fraud_suspected"), F.col("_rows")).otherwise(0)).cast("bigint").alias("suspected_ips"),
        F.count_distinct(F.when(F.col("fraud_suspected"), F.col("ip_address"))).alias("suspected_distinct_ips"),
    )
    return g.select(
        "campaign_name",
        "unique_ips",
        "suspected_ips",
        percent("suspected_ips", "unique_ips").alias("suspected_pct"),
        "suspected_distinct_ips",
        percent("suspected_distinct_ips", "unique_ips").alias("suspected_distinct_pct"),
    )


__all__ = [
    "campaign_daily_ctr", "campaign_fraud_rate", "conversion_funnel", "campaign_bounce_rate",
    "top_click_ips", "rapid_multi_ad_ips", "daily_fraud_summary", "high_risk_ips",
    "high_risk_device_distribution", "fraud_trend", "campaign_fraud_impact", "round_half_up",
]
