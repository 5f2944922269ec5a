"""Table inventories and key checks: profiles, key constraint counts, conformed loads."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clickguard.session import ts_lit
from clickguard.sources.scratch import stored

# The time column that dates each raw table.
TIME_COLUMNS = {
    "ads": "created_at",
    "raw_clicks": "click_time",
    "ad_connections": "connection_datetime",
    "ad_performance": "date",
}

PROFILE_SCHEMA = "table_name STRING, row_count BIGINT, min_time TIMESTAMP, max_time TIMESTAMP, status STRING"


def profile_tables(spark: SparkSession, loaders: dict[str, Callable[[], DataFrame]]) -> DataFrame:
    """Row count and time range per table; a table that cannot be read is reported missing."""
    parts = []
    for name, load in loaders.items():
        try:
            df = load()
            df.schema  # resolving the plan raises for a missing path
        except AnalysisException:
            parts.append(
                spark.createDataFrame([(name, None, None, None, "missing")], PROFILE_SCHEMA)
            )
            continue
        t = F.col(TIME_COLUMNS[name]).cast("timestamp")
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count("*").alias("row_count"),
                F.min(t).alias("min_time"),
                F.max(t).alias("max_time"),
                F.lit("ok").alias("status"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def key_report(name: str, df: DataFrame, keys: list[str], ad_ids: DataFrame | None) -> DataFrame:
    """Repeated keys, NULL keys and orphan ``ad_id`` values of one table, as one row."""
    any_null = F.lit(False)
    for k in keys:
        any_null = any_null | F.col(k).isNull()
    flagged = df.select(*keys, *(["ad_id"] if "ad_id" in df.columns and "ad_id" not in keys else []), any_null.alias("_null"))
    counts = flagged.agg(
        F.count_if("_null").alias("null_keys"),
        F.count_if(~F.col("_null")).alias("_full"),
    )
    distinct_keys = flagged.filter(~F.col("_null")).select(*keys).distinct().agg(F.count("*").alias("_distinct"))
    if ad_ids is None:
        orphans = flagged.sparkSession.range(1).select(F.lit(0).cast("bigint").alias("orphan_ad_ids"))
    else:
        orphans = (
            df.select("ad_id")
            .filter(F.col("ad_id").isNotNull())
            .join(ad_ids, "ad_id", "left_anti")
            .agg(F.count("*").alias("orphan_ad_ids"))
        )
    return counts.crossJoin(distinct_keys).crossJoin(orphans).select(
        F.lit(name).alias("table_name"),
        "null_keys",
        (F.col("_full") - F.col("_distinct")).alias("duplicate_keys"),
        "orphan_ad_ids",
    )


def check_keys(tables: dict[str, DataFrame], keys: dict[str, list[str]]) -> DataFrame:
    """One row per table with its key-constraint violations."""
    ad_ids = tables["ads"].select("ad_id").filter(F.col("ad_id").isNotNull()).distinct()
    parts = [
        key_report(name, df, keys[name], None if name == "ads" else ad_ids)
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_by_keys(
    tables: dict[str, DataFrame], keys: dict[str, list[str]], as_of
) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Conformed rows and rejected rows (with a ``reason``) of each raw table.

    Reasons, first match wins: ``null_key``, ``duplicate_key`` (every row of a
    key that occurs more than once) and ``orphan_ad_id`` (an ``ad_id`` matching
    no kept ad exactly).  A NULL ``ads.created_at`` becomes ``as_of``.
    """
    def classify(df: DataFrame, key: list[str]) -> DataFrame:
        null_key = F.lit(False)
        for k in key:
            null_key = null_key | F.col(k).isNull()
        # Keys are near-unique, so a count per key partitions evenly; rows without
        # a key need no count and are spread by their own number.
        spread = df.withColumn("_spread", F.when(null_key, F.monotonically_increasing_id()))
        dup = F.count("*").over(Window.partitionBy(*key, "_spread")) > 1
        return spread.withColumn("reason", F.when(null_key, "null_key").when(dup, "duplicate_key")).drop("_spread")

    kept, rejected = {}, {}
    # Stored, so that kept and rejected rows come from one classification.
    ads = stored(classify(tables["ads"], keys["ads"]))
    ads_kept = ads.filter(F.col("reason").isNull()).drop("reason").withColumn(
        "created_at", F.coalesce("created_at", ts_lit(as_of))
    )
    kept["ads"] = ads_kept
    rejected["ads"] = ads.filter(F.col("reason").isNotNull())
    kept_ids = ads_kept.select("ad_id")
    for name, df in tables.items():
        if name == "ads":
            continue
        c = classify(df, keys[name])
        known = kept_ids.withColumn("_known", F.lit(True))
        c = c.join(known, "ad_id", "left").withColumn(
            "reason",
            F.when(F.col("reason").isNotNull(), F.col("reason")).when(
                F.col("ad_id").isNotNull() & F.col("_known").isNull(), "orphan_ad_id"
            ),
        ).drop("_known").select(*df.columns, "reason")
        c = stored(c)
        kept[name] = c.filter(F.col("reason").isNull()).drop("reason")
        rejected[name] = c.filter(F.col("reason").isNotNull())
    return kept, rejected


def conform_counts(tables: dict[str, DataFrame], rejected: dict[str, DataFrame], kept: dict[str, DataFrame]) -> DataFrame:
    """rows_in, rows_kept and rejected counts per reason, one row per table."""
    parts = []
    for name in tables:
        r = rejected[name].agg(
            F.count_if(F.col("reason") == "null_key").alias("null_key"),
            F.count_if(F.col("reason") == "duplicate_key").alias("duplicate_key"),
            F.count_if(F.col("reason") == "orphan_ad_id").alias("orphan_ad_id"),
        )
        k = kept[name].agg(F.count("*").alias("rows_kept"))
        parts.append(
            r.crossJoin(k).select(
                F.lit(name).alias("table_name"),
                (F.col("rows_kept") + F.col("null_key") + F.col("duplicate_key") + F.col("orphan_ad_id")).alias("rows_in"),
                "rows_kept",
                "null_key",
                "duplicate_key",
                "orphan_ad_id",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
