"""Ad-level and IP-level risk features.

Ad features read the clean views (``clicks_view``, ``ads_view``,
``connections_view``).  IP features reproduce a three-way join of clicks,
performance rows and sign-ups on ``ad_id`` alone *without* building it: every
click of an ad with ``P`` performance rows and ``C`` sign-ups stands for
``m = P * C`` joined rows, so sums over the join are sums of per-ad totals
weighted by ``C`` or ``P``.  The join itself would grow quadratically per ad.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions import columns as C
from clickguard.operators.quantiles import group_quantiles


# ---------------------------------------------------------------- ad features
def ad_click_volume(clicks: DataFrame, ads: DataFrame) -> DataFrame:
    """Clicks, distinct IPs and clicks per IP of each ad, with advertiser and category."""
    vol = (
        clicks.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull())
        .groupBy("ad_id")
        .agg(F.count("*").alias("total_clicks"), F.count_distinct("ip_address").alias("unique_ips"))
    )
    return vol.join(ads.select("ad_id", "advertiser", "category"), "ad_id", "left").select(
        "ad_id",
        "total_clicks",
        "unique_ips",
        (F.col("total_clicks") / F.col("unique_ips")).alias("clicks_per_unique_ip"),
        "advertiser",
        "category",
    )


def click_gaps(clicks: DataFrame, key: str = "ad_id", bucket_seconds: int = 60) -> DataFrame:
    """Seconds between consecutive timed clicks of each ``key`` value, one row per gap.

    The ordering window runs per (key, time bucket), so a hot ad never lands
    in a single task: a bucket holds at most ``bucket_seconds`` of one ad's
    clicks.  The gap across each bucket edge comes from per-bucket first and
    last times, a window over one row per non-empty bucket of the ad.
    """
    bucket_us = bucket_seconds * 1_000_000
    t = F.unix_micros("click_time")
    timed = clicks.filter(F.col(key).isNotNull() & F.col("click_time").isNotNull()).select(
        key, t.alias("_t"), F.floor(t / F.lit(bucket_us)).cast("bigint").alias("_b")
    )
    w = Window.partitionBy(key, "_b").orderBy("_t")
    inner = timed.withColumn("_prev", F.lag("_t").over(w)).filter(F.col("_prev").isNotNull()).select(
        key, ((F.col("_t") - F.col("_prev")) / F.lit(1_000_000.0)).alias("gap")
    )
    buckets = timed.groupBy(key, "_b").agg(F.min("_t").alias("_first"), F.max("_t").alias("_last"))
    wb = Window.partitionBy(key).orderBy("_b")
    edges = buckets.withColumn("_prev_last", F.lag("_last").over(wb)).filter(F.col("_prev_last").isNotNull()).select(
        key, ((F.col("_first") - F.col("_prev_last")) / F.lit(1_000_000.0)).alias("gap")
    )
    return inner.unionByName(edges)


def ad_click_gaps(clicks: DataFrame) -> DataFrame:
    """Mean and exact median gap per ad with at least one gap."""
    gaps = click_gaps(clicks)
    means = gaps.groupBy("ad_id").agg(F.avg("gap").alias("avg_time_between_clicks"))
    med = group_quantiles(gaps, ["ad_id"], "gap", {"median_time_between_clicks": 0.5})
    return means.join(med.drop("_n"), "ad_id", "inner")


def ad_suspicious_ip_ratio(clicks: DataFrame, threshold: int = 10) -> DataFrame:
    """Share of an ad's IPs with more than ``threshold`` clicks on it."""
    per_pair = (
        clicks.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull())
        .groupBy("ad_id", "ip_address")
        .agg(F.count("*").alias("n"))
    )
    return per_pair.groupBy("ad_id").agg(
        (F.count_if(F.col("n") > threshold) / F.count("*")).alias("ratio_suspicious_ips")
    )


def ad_ip_concentration(clicks: DataFrame) -> DataFrame:
    """How concentrated an ad's clicks are on few IPs.

    Per ad with clicks from known IPs: clicks, distinct IPs, the share of the
    busiest IP, and the Herfindahl index (sum of squared IP shares; 1 means a
    single IP).  Clicks are reduced to (ad, IP) counts first, so a hot ad costs
    one row per IP in the second aggregation.
    """
    pairs = (
        clicks.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull())
        .groupBy("ad_id", "ip_address")
        .agg(F.count("*").alias("n"))
    )
    agg = pairs.groupBy("ad_id").agg(
        F.sum("n").alias("clicks"),
        F.count("*").alias("unique_ips"),
        F.max("n").alias("_top"),
        F.sum(F.pow("n", F.lit(2))).alias("_sq"),
    )
    return agg.select(
        "ad_id",
        F.col("clicks").cast("bigint").alias("clicks"),
        "unique_ips",
        (F.col("_top") / F.col("clicks")).alias("top_ip_share"),
        (F.col("_sq") / F.pow("clicks", F.lit(2))).alias("ip_herfindahl"),
    )


def ad_temp_email_ratio(conns: DataFrame) -> DataFrame:
    """Mean disposable-domain flag of an ad's sign-ups; NULL e-mails count as 0."""
    return (
        conns.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(F.avg(C.temp_email_flag("email")).alias("ratio_temp_emails"))
    )


def ad_click_farm_score(conns: DataFrame) -> DataFrame:
    """Per ad, the most distinct ads signed up on by any one IP that signed up on it."""
    pairs = conns.filter(F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull()).select(
        "ad_id", "ip_address"
    ).distinct()
    per_ip = pairs.groupBy("ip_address").agg(F.count("*").alias("_ads"))
    return pairs.join(per_ip, "ip_address").groupBy("ad_id").agg(F.max("_ads").alias("max_ads_per_ip"))


def ad_click_shares(clicks: DataFrame) -> DataFrame:
    """Shares of an ad's clicks without a device label and from the broadcast address."""
    no_device = (C.strip_ws("device_type").isNull() | (C.strip_ws("device_type") == "")).cast("int")
    broadcast = F.coalesce(F.col("ip_address") == C.BROADCAST_IP, F.lit(False)).cast("int")
    return (
        clicks.filter(F.col("ad_id").isNotNull())
        .groupBy("ad_id")
        .agg(F.avg(no_device).alias("ratio_invalid_devices"), F.avg(broadcast).alias("ratio_broadcast_ips"))
    )


def ad_invalid_device_ratio(clicks: DataFrame) -> DataFrame:
    return ad_click_shares(clicks).select("ad_id", "ratio_invalid_devices")


def ad_broadcast_ip_ratio(clicks: DataFrame) -> DataFrame:
    return ad_click_shares(clicks).select("ad_id", "ratio_broadcast_ips")


AD_FEATURE_COLUMNS = [
    "ad_id", "total_clicks", "unique_ips", "advertiser", "category", "clicks_per_unique_ip",
    "avg_time_between_clicks", "median_time_between_clicks", "ratio_suspicious_ips",
    "ratio_temp_emails", "max_ads_per_ip", "ratio_invalid_devices", "ratio_broadcast_ips",
]


def ad_features(clicks: DataFrame, ads: DataFrame, conns: DataFrame) -> DataFrame:
    """All ad measures for ads with clicks; a missing numeric becomes 0, text stays NULL."""
    out = (
        ad_click_volume(clicks, ads)
        .join(ad_click_gaps(clicks), "ad_id", "left")
        .join(ad_suspicious_ip_ratio(clicks), "ad_id", "left")
        .join(ad_temp_email_ratio(conns), "ad_id", "left")
        .join(ad_click_farm_score(conns), "ad_id", "left")
        .join(ad_click_shares(clicks), "ad_id", "left")
    )
    numeric = [c for c in AD_FEATURE_COLUMNS if c not in ("ad_id", "advertiser", "category")]
    return out.fillna(0, subset=numeric).select(*AD_FEATURE_COLUMNS)


# ---------------------------------------------------------------- IP features
def ad_context_weights(perf: DataFrame, conns: DataFrame) -> DataFrame:
    """Per ad with P >= 1 performance rows and C >= 1 sign-ups: P, C, R and summed clicks and conversions.

    ``conns`` are cleaned sign-ups; R counts those with a risky domain.
    """
    p = perf.filter(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.count("*").alias("P"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("SC"),
        F.coalesce(F.sum("conversions"), F.lit(0)).cast("bigint").alias("SV"),
    )
    c = conns.filter(F.col("ad_id").isNotNull()).groupBy("ad_id").agg(
        F.count("*").alias("C"), F.sum(C.email_risk("email")).cast("bigint").alias("R")
    )
    return p.join(c, "ad_id", "inner")


def ip_risk_measures(clicks: DataFrame, perf: DataFrame, conns: DataFrame) -> DataFrame:
    """The six per-IP measures over the ad-joined click context, in one aggregation.

    ``clicks`` are cleaned clicks.  They are counted per (ad, IP, device) before
    the join, so a busy ad brings its groups to one key, not its clicks; the
    per-ad weight table has one row per ad, so the join never multiplies rows.
    """
    weights = ad_context_weights(perf, conns)
    groups = clicks.dropna(subset=["ad_id", "ip_address"]).groupBy("ad_id", "ip_address", "device_type").agg(
        F.count("*").alias("_n"), F.min("click_time").alias("_first"), F.max("click_time").alias("_last")
    )
    ctx = groups.join(weights, "ad_id", "inner")
    m = F.col("_n") * F.col("P") * F.col("C")
    agg = ctx.groupBy("ip_address").agg(
        F.sum(F.col("_n") * F.col("C") * F.col("SC")).cast("bigint").alias("total_clicks"),
        F.sum(F.col("_n") * F.col("C") * F.col("SV")).cast("bigint").alias("total_conversions"),
        F.min("_first").alias("_t0"),
        F.max("_last").alias("_t1"),
        F.sum(m).alias("_m"),
        F.sum(F.col("_n") * F.col("P") * F.col("R")).alias("_pr"),
        F.count_distinct("device_type").alias("unique_devices_per_ip"),
    )
    return agg.select(
        "ip_address",
        "total_clicks",
        "total_conversions",
        F.when(F.col("total_conversions") == 0, F.lit(float("inf")))
        .otherwise(F.col("total_clicks") / F.col("total_conversions"))
        .alias("click_to_conv_ratio"),
        F.when(F.col("_m") > 1, C.seconds_between("_t1", "_t0") / (F.col("_m") - 1)).alias(
            "avg_time_between_clicks_sec"
        ),
        "unique_devices_per_ip",
        (F.col("_pr") / F.col("_m")).alias("avg_email_risk_score"),
    )


RISK_COLUMNS = [
    "ip_address", "total_clicks", "total_conversions", "click_to_conv_ratio",
    "avg_time_between_clicks_sec", "unique_devices_per_ip", "avg_email_risk_score",
    "flag_high_click_to_conv_ratio", "flag_short_avg_time_between_clicks",
    "flag_many_devices_per_ip", "flag_high_email_risk", "fraud_risk_score", "fraud_suspected",
]


def ip_risk_features(clicks: DataFrame, perf: DataFrame, conns: DataFrame) -> DataFrame:
    """The per-IP risk table: measures, four flags, their count and the verdict."""
    m = ip_risk_measures(clicks, perf, conns)
    flags = {
        "flag_high_click_to_conv_ratio": F.coalesce(F.col("click_to_conv_ratio") > 50, F.lit(False)),
        "flag_short_avg_time_between_clicks": F.coalesce(F.col("avg_time_between_clicks_sec") < 5, F.lit(False)),
        "flag_many_devices_per_ip": F.coalesce(F.col("unique_devices_per_ip") > 5, F.lit(False)),
        "flag_high_email_risk": F.coalesce(F.col("avg_email_risk_score") > 0.5, F.lit(False)),
    }
    out = m.withColumns(flags)
    score = sum((F.col(f).cast("int") for f in flags), F.lit(0))
    return out.withColumn("fraud_risk_score", score.cast("int")).withColumn(
        "fraud_suspected", F.col("fraud_risk_score") >= 2
    ).select(*RISK_COLUMNS)
