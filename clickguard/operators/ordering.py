"""Global ranks and running sums without a single-partition window.

A window with ``orderBy`` but no ``partitionBy`` moves every row into one
task.  Instead the rows are range-partitioned and sorted, each row records its
sorted partition and position, and the result is stored so the range
boundaries cannot change between uses.  Per-partition totals (one row per
partition) give each partition's offset; the running value inside a partition
is a window over that partition alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.sources.scratch import stored


def running_sums(df: DataFrame, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """Add, for every name in ``values``, the inclusive running sum of that column in ``order``.

    Ties in ``order`` are broken by the sort's physical order; callers pass a
    total order when the result must be deterministic.
    """
    sorted_df = stored(
        df.withColumns({f"_val_{k}": v for k, v in values.items()})
        .orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    names = list(values)
    per_part = sorted_df.groupBy("_pid").agg(*[F.sum(f"_val_{k}").alias(f"_part_{k}") for k in names])
    wp = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the shuffle partition count.
    offsets = per_part.select(
        "_pid", *[F.coalesce(F.sum(f"_part_{k}").over(wp), F.lit(0)).alias(f"_off_{k}") for k in names]
    )
    wi = Window.partitionBy("_pid").orderBy("_pos").rowsBetween(Window.unboundedPreceding, 0)
    out = sorted_df.join(F.broadcast(offsets), "_pid", "left")
    for k in names:
        out = out.withColumn(k, F.col(f"_off_{k}") + F.sum(f"_val_{k}").over(wi))
    drop = ["_pid", "_pos", *[f"_val_{k}" for k in names], *[f"_off_{k}" for k in names]]
    return out.drop(*drop)


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based row number in ``order`` over the whole DataFrame."""
    return running_sums(df, order, {name: F.lit(1).cast("bigint")})
