"""Session settings every job relies on.

All times are UTC, so the session time zone is pinned.  Reliable checkpoints
go to the folder the cluster names in ``spark.checkpoint.dir``; without
one they go under the warehouse folder, which all executors share too.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import SparkSession

# The normal evaluation time of the click tables: the end of the activity span.
DEFAULT_AS_OF = "2026-04-01 00:00:00"

_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, **conf) -> SparkSession:
    """A session for local runs; clusters pass their own settings through ``conf``."""
    builder = (
        SparkSession.builder.master(master)
        .appName("clickguard")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for key, value in {**_SETTINGS, **conf}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare_session(spark)
    return spark


def prepare_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings the operators assume and make sure checkpoints work."""
    for key, value in _SETTINGS.items():
        spark.conf.set(key, value)
    checkpoint_dir(spark)
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder of the session, one under the warehouse if unset."""
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/checkpoints"
    spark.sparkContext.setCheckpointDir(configured)
    return spark.sparkContext.getCheckpointDir() or configured


def as_timestamp(as_of) -> _dt.datetime:
    """Parse an ``as_of`` argument (text or datetime) into a naive UTC datetime."""
    if isinstance(as_of, _dt.datetime):
        if as_of.tzinfo is not None:
            as_of = as_of.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return as_of
    if isinstance(as_of, _dt.date):
        return _dt.datetime(as_of.year, as_of.month, as_of.day)
    return _dt.datetime.fromisoformat(str(as_of).strip().replace("T", " "))


def ts_lit(value):
    """A timestamp literal read in the session time zone (UTC), independent of the host zone."""
    from pyspark.sql import functions as F

    t = as_timestamp(value)
    return F.lit(t.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp")
