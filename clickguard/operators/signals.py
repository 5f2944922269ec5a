"""Daily per-(ad, IP) fraud signals and their parts."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.columns import BROADCAST_IP
from clickguard.operators.rules import recent_window
from clickguard.session import as_timestamp, ts_lit

_HOUR_US = 3_600_000_000


def _timed_pairs(clicks: DataFrame) -> DataFrame:
    return clicks.filter(
        F.col("click_time").isNotNull() & F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull()
    )


def trailing_click_count(clicks: DataFrame, span_seconds: int = 300, extra: list[str] | None = None) -> DataFrame:
    """Per click, the clicks of its (ad, IP) in ``[t - span, t]``, ties included."""
    return _with_trailing_count(clicks, span_seconds, extra or []).drop("_day")


def _with_trailing_count(clicks: DataFrame, span_seconds: int, extra: list[str]) -> DataFrame:
    """Timed clicks with ``cnt_5min`` and ``_day``, the days since 1970 in UTC.

    A window over a whole (ad, IP) pair would put a hot pair's history into a
    single task.  Instead each pair is cut into UTC hours, and the clicks of the
    last ``span`` of an hour are copied into the next hour as context rows, so a
    window partition holds at most one hour (plus ``span``) of one pair.  Rows are
    spread by pair and day, so that sums per pair and day need no further shuffle.
    """
    span_us = span_seconds * 1_000_000
    if span_us > _HOUR_US:
        raise ValueError("span must not exceed one hour")
    keep = ["click_id", "ad_id", "ip_address", "click_time", *extra]
    t = F.unix_micros("click_time")
    hour = F.floor(t / F.lit(_HOUR_US)).cast("bigint")
    tail = (t - hour * F.lit(_HOUR_US)) >= F.lit(_HOUR_US - span_us)
    buckets = F.when(tail, F.array(hour, hour + 1)).otherwise(F.array(hour))
    rows = (
        _timed_pairs(clicks)
        .select(*keep, t.alias("_t"), hour.alias("_own"), F.explode(buckets).alias("_bucket"))
        .withColumn("_day", F.floor(F.col("_bucket") / 24).cast("int"))
        .repartition("ad_id", "ip_address", "_day")
    )
    w = Window.partitionBy("ad_id", "ip_address", "_day", "_bucket").orderBy("_t").rangeBetween(-span_us, 0)
    return (
        rows.withColumn("cnt_5min", F.count("*").over(w))
        .filter(F.col("_bucket") == F.col("_own"))
        .select(*keep, "cnt_5min", "_day")
    )


def daily_click_stats(clicks: DataFrame) -> DataFrame:
    """Per (day, ad, IP): clicks, distinct devices and referrers, largest 5-minute burst,
    and the night clicks (hours 0-5 UTC), in one shuffle.

    Distinct values are counted where they first appear in the sorted rows of a pair
    and day; ``count_distinct`` would shuffle every click once more for each column.
    """
    trailing = _with_trailing_count(clicks, 300, ["device_type", "referrer_url"])
    keys = ["ad_id", "ip_address", "_day"]
    for c in ("device_type", "referrer_url"):
        first = F.row_number().over(Window.partitionBy(*keys, c).orderBy(F.lit(1))) == 1
        trailing = trailing.withColumn(f"_new_{c}", first & F.col(c).isNotNull())
    stats = trailing.groupBy(*keys).agg(
        F.count("*").cast("int").alias("clicks_day"),
        F.count_if("_new_device_type").cast("int").alias("uniq_devices_day"),
        F.count_if("_new_referrer_url").cast("int").alias("uniq_referrers_day"),
        F.max("cnt_5min").cast("int").alias("burst_max_5min"),
        F.count_if(F.hour("click_time") <= 5).alias("_night"),
    )
    return stats.select(F.date_from_unix_date("_day").alias("as_of_date"), *[c for c in stats.columns if c != "_day"])


def night_click_rate(clicks: DataFrame) -> DataFrame:
    """Share of a (day, ad, IP) group's clicks in hours 0 to 5 UTC."""
    return (
        _timed_pairs(clicks)
        .groupBy(F.to_date("click_time").alias("as_of_date"), "ad_id", "ip_address")
        .agg(F.avg(F.when(F.hour("click_time") <= 5, 1).otherwise(0)).alias("night_click_rate"))
    )


def ads_per_ip_24h(clicks: DataFrame, as_of, bounded: bool = False) -> DataFrame:
    """Distinct ads per (calendar day, IP) among clicks at or after ``as_of - 24 h``.

    With ``bounded`` clicks after ``as_of`` are left out as well.
    """
    return (
        clicks.filter(recent_window(as_of, _dt.timedelta(hours=24), bounded) & F.col("ip_address").isNotNull())
        .groupBy(F.to_date("click_time").alias("as_of_date"), "ip_address")
        .agg(F.count_distinct("ad_id").cast("int").alias("uniq_ads_ip_24h"))
    )


def performance_7d(perf: DataFrame, as_of, exact: bool = False, bounded: bool = False) -> DataFrame:
    """Unweighted mean ctr and conversion rate per ad over dates >= as_of's date - 7.

    With ``exact`` the means stay decimal, so later rounding and comparisons
    see the exact value.  With ``bounded`` dates after as_of's date are left out.
    """
    day = as_timestamp(as_of).date()
    window = F.col("date") >= F.lit(day - _dt.timedelta(days=7))
    if bounded:
        window = window & (F.col("date") <= F.lit(day))
    recent = perf.filter(window & F.col("ad_id").isNotNull())
    if exact:
        # Decimal sum over count keeps the mean exact to well beyond four places.
        def mean(c):
            return F.try_divide(F.sum(c).cast("decimal(30,4)"), F.count(c).cast("decimal(20,0)"))

        return recent.groupBy("ad_id").agg(mean("ctr").alias("ctr_7d"), mean("conversion_rate").alias("conv_rate_7d"))
    return recent.groupBy("ad_id").agg(
        F.avg(F.col("ctr").cast("double")).alias("ctr_7d"),
        F.avg(F.col("conversion_rate").cast("double")).alias("conv_rate_7d"),
    )


def fraud_signals(clicks: DataFrame, perf: DataFrame, as_of) -> DataFrame:
    """New signal rows, one per (day, ad, IP), with defaults and three flags.

    The per-(day, IP) ad counts and per-ad 7-day rates are small relative to
    the groups and are joined on their own keys; rates are rounded half up to
    four places by the decimal cast.
    """
    stats = daily_click_stats(clicks)
    ads24 = ads_per_ip_24h(clicks, as_of)
    perf7 = performance_7d(perf, as_of, exact=True)
    night = F.try_divide(F.col("_night").cast("decimal(20,0)"), F.col("clicks_day").cast("decimal(20,0)"))
    ctr7 = F.coalesce(F.col("ctr_7d"), F.lit(0))
    return (
        stats.join(ads24, ["as_of_date", "ip_address"], "left")
        .join(perf7, "ad_id", "left")
        .select(
            "as_of_date",
            "ad_id",
            "ip_address",
            "clicks_day",
            "uniq_devices_day",
            "uniq_referrers_day",
            "burst_max_5min",
            F.coalesce("uniq_ads_ip_24h", F.lit(1)).cast("int").alias("uniq_ads_ip_24h"),
            ctr7.cast("decimal(6,4)").alias("ctr_7d"),
            F.coalesce("conv_rate_7d", F.lit(0)).cast("decimal(6,4)").alias("conv_rate_7d"),
            night.cast("decimal(6,4)").alias("night_click_rate"),
            (F.col("ip_address") == BROADCAST_IP).alias("invalid_ip_flag"),
            (F.col("uniq_devices_day") == 0).alias("missing_device_flag"),
            (ctr7 > F.lit(0.5)).alias("suspicious_ctr_flag"),
        )
    )


def first_hour_clicks(staged: DataFrame) -> DataFrame:
    """Per valid IP, when it first appears and its clicks within an hour from then; misdated clicks don't count.

    Clicks are counted per IP and time first, so that the join carries no repeated clicks of a busy IP.
    """
    dated = staged.where("ip_inet is not null and not future_time and not ancient_time")
    counts = dated.groupBy(F.col("ip_inet").alias("ip_address"), "click_ts").agg(F.count("*").alias("clicks"))
    first = counts.groupBy("ip_address").agg(F.min("click_ts").alias("first_seen"))
    early = counts.join(first, "ip_address").where(F.col("click_ts") < F.col("first_seen") + F.expr("interval 1 hour"))
    return early.groupBy("ip_address", "first_seen").agg(F.sum("clicks").alias("first_hour_clicks"))
