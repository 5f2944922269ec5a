"""How many different IPs campaigns reach, from stored daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LG_REGISTERS = 12  # 4 kB a full summary, standard error 1.6 %


def daily_reach(staged: DataFrame, ads: DataFrame) -> DataFrame:
    """Per campaign and UTC date: clicks with a valid IP, and a mergeable summary of their distinct IPs.

    Clicks are summarised per ad first, so that the join meets one row per ad and date.
    """
    clicks = staged.where("ip_inet is not null and ad_id is not null and click_ts is not null")
    per_ad = clicks.groupBy("ad_id", F.to_date("click_ts").alias("date")).agg(
        F.count("*").alias("clicks"), F.hll_sketch_agg("ip_inet", F.lit(LG_REGISTERS)).alias("ips")
    )
    named = ads.where("campaign_name is not null").select("ad_id", "campaign_name")
    return per_ad.join(named, "ad_id").groupBy("campaign_name", "date").agg(F.sum("clicks").alias("clicks"), F.hll_union_agg("ips").alias("ips"))


def reach_between(daily: DataFrame, first, last) -> DataFrame:
    """Per campaign, clicks and estimated distinct IPs over any range of dates, from summaries alone."""
    inside = daily.where(F.col("date").between(F.lit(first).cast("date"), F.lit(last).cast("date")))
    return inside.groupBy("campaign_name").agg(F.sum("clicks").alias("clicks"), F.hll_sketch_estimate(F.hll_union_agg("ips")).alias("reach"))


def rolling_reach(daily: DataFrame, until, days: tuple[int, ...] = (1, 7, 28)) -> DataFrame:
    """Per campaign and date before ``until``: its clicks, and distinct IPs over the last ``days`` dates.

    A campaign has a row for every date on which the longest range holds a click.
    """
    known = daily.where(F.col("date") < F.lit(until).cast("date"))
    ahead = known.select("*", F.explode(F.sequence(F.lit(0), F.lit(max(days) - 1))).alias("ago")).withColumn("on", F.date_add("date", F.col("ago")))
    ranges = [F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("ago") < n, F.col("ips")))) for n in days]
    return (
        ahead.where(F.col("on") < F.lit(until).cast("date"))
        .groupBy("campaign_name", F.col("on").alias("date"))
        .agg(
            F.coalesce(F.sum(F.when(F.col("ago") == 0, F.col("clicks"))), F.lit(0)).alias("clicks"),
            *[F.coalesce(r, F.lit(0)).cast("bigint").alias(f"reach_{n}d") for n, r in zip(days, ranges)],
        )
    )
