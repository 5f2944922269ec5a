"""Alarms when suspect clicks rise above their weekly rhythm."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.session import as_timestamp

WATCHED_HOURS = 168


def suspect_click_alarms(suspects: DataFrame, as_of, weeks: int = 3, slack: float = 0.5, limit: float = 10.0) -> DataFrame:
    """Alarms over the last 168 whole hours before ``as_of``: (ad_id, alarm_hour, started, clicks, expected_clicks).

    An hour is expected to bring the mean of the same hour in the ``weeks`` before.
    The excess over it, in standard deviations of a Poisson count less ``slack``,
    adds up while it stays above 0 (a cumulative-sum test); beyond ``limit`` there
    is an alarm and the sum starts anew.  Clicks become counts per ad and hour
    first, so the walk over an ad's hours has 168 steps however many clicks it had.
    """
    end = as_timestamp(as_of).replace(minute=0, second=0, microsecond=0)
    start = end - dt.timedelta(hours=WATCHED_HOURS)
    epoch = int(start.replace(tzinfo=dt.timezone.utc).timestamp()) // 3600
    hour = F.floor(F.unix_micros("click_time") / 3_600_000_000).cast("bigint") - epoch
    slot, week = F.pmod("hour", F.lit(WATCHED_HOURS)), F.floor(F.col("hour") / WATCHED_HOURS)
    counts = (
        suspects.where("ad_id is not null and click_time is not null").groupBy("ad_id", hour.alias("hour")).agg(F.count("*").alias("n"))
        .where((F.col("hour") < WATCHED_HOURS) & (F.col("hour") >= -weeks * WATCHED_HOURS))
        .groupBy("ad_id", slot.cast("int").alias("slot"))
        .agg(F.sum(F.when(week == 0, F.col("n")).otherwise(0)).alias("x"), (F.sum(F.when(week < 0, F.col("n")).otherwise(0)) / weeks).alias("m"))
    )
    known = counts.groupBy("ad_id").agg(F.map_from_entries(F.collect_list(F.struct("slot", F.struct("x", "m")))).alias("hours"))

    zero = F.struct(
        F.lit(0.0).alias("sum"), F.lit(0).alias("started"), F.lit(0).cast("bigint").alias("clicks"), F.lit(0.0).alias("expected"),
        F.array().cast("array<struct<hour:int,started:int,clicks:bigint,expected_clicks:double>>").alias("alarms"),
    )

    def step(state, now):
        x, m = F.coalesce(now["at"]["x"], F.lit(0)).cast("bigint"), F.coalesce(now["at"]["m"], F.lit(0.0))
        fresh = state["sum"] == 0
        total = state["sum"] + (x - m) / F.sqrt(F.greatest(m, F.lit(1.0))) - F.lit(slack)
        total = F.when(total < 1e-9, 0.0).otherwise(total)
        started = F.when(fresh, now["hour"]).otherwise(state["started"])
        clicks, expected = x + F.when(fresh, 0).otherwise(state["clicks"]), m + F.when(fresh, 0.0).otherwise(state["expected"])
        alarm = F.struct(now["hour"].alias("hour"), started.alias("started"), clicks.alias("clicks"), expected.alias("expected_clicks"))
        return F.struct(
            F.when(total > limit, 0.0).otherwise(total).alias("sum"), started.alias("started"), clicks.alias("clicks"), expected.alias("expected"),
            F.when(total > limit, F.array_append(state["alarms"], alarm)).otherwise(state["alarms"]).alias("alarms"),
        )

    hours = F.transform(F.sequence(F.lit(0), F.lit(WATCHED_HOURS - 1)), lambda h: F.struct(h.alias("hour"), F.col("hours")[h].alias("at")))
    found = known.select("ad_id", F.inline(F.aggregate(hours, zero, step, lambda state: state["alarms"])))
    moment = {name: F.timestamp_seconds((F.col(name) + epoch) * 3600) for name in ("hour", "started")}
    return found.select("ad_id", moment["hour"].alias("alarm_hour"), moment["started"].alias("started"), "clicks", "expected_clicks")
