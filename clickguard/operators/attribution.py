"""What clicks led to: sign-ups, installs per channel, and clicks worth paying for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.functions.columns import seconds_between
from clickguard.operators.identity import parse_event_time
from clickguard.operators.quantiles import group_quantiles

_PAIR = ["ad_id", "ip_address"]


def attribute_signups(conns: DataFrame, clicks: DataFrame) -> DataFrame:
    """Every sign-up with the last click before it by the same IP on the same ad, if any.

    Clicks and sign-ups are ordered within each hour of an (ad, IP) pair; the last
    click of earlier hours comes from a table with one row per hour, so a busy
    pair is spread over many tasks.  Of clicks at the same time the larger
    ``click_id`` counts.
    """
    complete = F.col("ad_id").isNotNull() & F.col("ip_address").isNotNull() & F.col("connection_datetime").isNotNull()
    signups = conns.select("conn_id", *_PAIR, "connection_datetime")
    last = F.struct("click_time", "click_id")
    made = clicks.where(F.col("click_time").isNotNull()).dropna(subset=_PAIR)
    made = made.groupBy(*_PAIR, "click_time").agg(F.max("click_id").alias("click_id"))
    made = made.select(F.lit(None).cast("bigint").alias("conn_id"), *_PAIR, F.col("click_time").alias("_t"), last.alias("_click"))
    asked = signups.where(complete).select("conn_id", *_PAIR, F.col("connection_datetime").alias("_t"), F.lit(None).alias("_click"))
    asked = asked.withColumn("_is_signup", F.lit(True))
    events = asked.unionByName(made.withColumn("_is_signup", F.lit(False))).withColumn("_hour", F.date_trunc("hour", "_t"))

    so_far = Window.partitionBy(*_PAIR, "_hour").orderBy("_t", "_is_signup").rowsBetween(Window.unboundedPreceding, 0)
    found = events.withColumn("_found", F.max("_click").over(so_far)).where("_is_signup")
    earlier = Window.partitionBy(*_PAIR).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = events.groupBy(*_PAIR, "_hour").agg(F.max("_click").alias("_last"))
    hours = hours.select(*_PAIR, "_hour", F.max("_last").over(earlier).alias("_before"))
    found = found.join(hours, [*_PAIR, "_hour"]).withColumn("_found", F.coalesce("_found", "_before"))
    found = found.select("conn_id", *_PAIR, F.col("_t").alias("connection_datetime"), "_found.click_id", "_found.click_time")
    unmatched = signups.where(~complete).withColumns(
        {"click_id": F.lit(None).cast("bigint"), "click_time": F.lit(None).cast("timestamp")}
    )
    return found.unionByName(unmatched).withColumn("seconds_to_signup", seconds_between("connection_datetime", "click_time"))


def channel_install_quality(source: DataFrame) -> DataFrame:
    """Per publisher channel: clicks, IPs, installs, install rate and median seconds from click to install."""
    # A number outside the channels' range stands for NULL, so that its rows join too.
    rows = source.withColumn("_key", F.coalesce(F.col("channel").cast("bigint"), F.lit(1 << 40)))
    installed = F.col("is_attributed") == 1
    totals = rows.groupBy("_key").agg(
        F.first("channel").alias("channel"),
        F.count("*").alias("clicks"),
        F.count_distinct("ip").alias("ips"),
        F.count_if(installed).alias("installs"),
    )
    waits = rows.where(installed).select(
        "_key", seconds_between(parse_event_time("attributed_time"), parse_event_time("click_time")).alias("seconds")
    )
    medians = group_quantiles(waits, ["_key"], "seconds", {"median_install_seconds": 0.5})
    return totals.join(medians, "_key", "left").select(
        "channel", "clicks", "ips", "installs", (F.col("installs") / F.col("clicks")).alias("install_rate"), "median_install_seconds"
    )


CLICK_VERDICTS = ["bad_time", "bad_ip", "bot", "repeated", "suspect", "valid_clicks"]


def reconcile_billable_clicks(staged: DataFrame, perf: DataFrame, risk: DataFrame) -> DataFrame:
    """Logged clicks per ad and day, split by why they are not billable, beside the reported clicks.

    ``staged`` are staged clicks, ``perf`` clean reports and ``risk`` the per-IP
    risk table.  Clicks are counted per (ad, IP, second) first: one click of each
    second counts and the others repeat it, so no click is ever ranked.
    """
    bad_time = F.col("future_time") | F.col("ancient_time")
    verdict = F.when(bad_time, "bad_time").when(F.col("ip_inet").isNull(), "bad_ip").when(F.col("bot_ua"), "bot")
    clicks = staged.where(F.col("ad_id").isNotNull()).withColumn("_verdict", F.coalesce(verdict, F.lit("left")))
    counted = [F.count_if(F.col("_verdict") == v).alias(v) for v in ("bad_time", "bad_ip", "bot", "left")]
    seconds = clicks.groupBy("ad_id", "ip_inet", F.date_trunc("second", "click_ts").alias("_second")).agg(*counted)
    days = seconds.groupBy("ad_id", "ip_inet", F.to_date("_second").alias("day")).agg(
        *[F.sum(v).alias(v) for v in ("bad_time", "bad_ip", "bot")],
        F.sum("left").alias("_left"),
        F.count_if(F.col("left") > 0).alias("_once"),
    )
    suspects = risk.where("fraud_suspected").select(F.col("ip_address").alias("ip_inet"), F.lit(True).alias("_suspect")).distinct()
    days = days.join(suspects, "ip_inet", "left").withColumns(
        {
            "repeated": F.col("_left") - F.col("_once"),
            "suspect": F.when(F.col("_suspect"), F.col("_once")).otherwise(0),
            "valid_clicks": F.when(F.col("_suspect"), 0).otherwise(F.col("_once")),
        }
    )
    logged = days.groupBy("ad_id", "day").agg(*[F.sum(v).alias(v) for v in CLICK_VERDICTS])
    reports = perf.where(F.col("ad_id").isNotNull() & F.col("date").isNotNull())
    reports = reports.groupBy("ad_id", F.col("date").alias("day")).agg(F.sum("clicks").cast("bigint").alias("reported_clicks"))
    both = logged.join(reports, ["ad_id", "day"], "full").fillna(0, subset=CLICK_VERDICTS)
    return both.select(
        "ad_id",
        "day",
        sum((F.col(v) for v in CLICK_VERDICTS[1:]), F.col(CLICK_VERDICTS[0])).alias("logged_clicks"),
        *CLICK_VERDICTS,
        "reported_clicks",
        (F.col("reported_clicks") - F.col("valid_clicks")).alias("difference"),
    )
