"""Exact quantiles per group without holding a group's values in one task.

``percentile``/``median`` aggregates keep every distinct value of a group in a
single buffer, which fails for a hot group (one ad with a quarter of all
clicks).  Here the values are first counted per (group, coarse bucket) with
map-side combining; the buckets that hold the wanted ranks are found with a
window over the small bucket table; only the values of those buckets are
counted per distinct value and ranked.  Interpolation is linear between order
statistics at position ``q * (n - 1)``, as in SQL ``percentile`` and numpy.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


# Coarse buckets per doubling of |v|: few for each of many groups, many for a single one,
# whose values (scores, say) may all differ and lie close together.
GROUPED_BUCKETS = 64.0
SINGLE_GROUP_BUCKETS = 65536.0


def _bucket(v: Column, per_doubling: float) -> Column:
    """Order-preserving coarse bucket."""
    mag = F.floor(F.log2(F.lit(1.0) + F.abs(v)) * F.lit(per_doubling)).cast("bigint")
    return F.when(v < 0, -mag - 1).otherwise(mag)


def group_quantiles(df: DataFrame, keys: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """One row per group: its row count ``_n`` and one column per named quantile."""
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    vals = vals.withColumn("_b", _bucket(F.col("_v"), GROUPED_BUCKETS if keys else SINGLE_GROUP_BUCKETS))
    buckets = vals.groupBy(*keys, "_b").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys).orderBy("_b") if keys else Window.orderBy("_b")
    buckets = buckets.withColumn("_hi_cum", F.sum("_c").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    totals = buckets.groupBy(*keys).agg(F.sum("_c").alias("_n"))

    # The ranks wanted per group: floor and ceil of q * (n - 1) for every q.
    targets = totals
    rank_cols = []
    for name, q in qs.items():
        pos = F.lit(float(q)) * (F.col("_n") - 1)
        targets = targets.withColumn(f"{name}__pos", pos)
        targets = targets.withColumn(f"{name}__lo", F.floor(pos).cast("bigint"))
        targets = targets.withColumn(f"{name}__hi", F.ceil(pos).cast("bigint"))
        rank_cols += [f"{name}__lo", f"{name}__hi"]
    ranks = targets.select(*keys, F.explode(F.array(*[F.col(c) for c in rank_cols])).alias("_r")).distinct()
    located = (
        ranks.join(buckets, keys, "inner") if keys else ranks.crossJoin(buckets)
    ).filter((F.col("_r") >= F.col("_hi_cum") - F.col("_c")) & (F.col("_r") < F.col("_hi_cum")))
    located = located.select(*keys, "_b", "_r", (F.col("_hi_cum") - F.col("_c")).alias("_before"))

    chosen = located.select(*keys, "_b").distinct()
    in_bucket = vals.join(chosen, [*keys, "_b"], "left_semi").groupBy(*keys, "_b", "_v").agg(F.count("*").alias("_vc"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v")
    in_bucket = in_bucket.withColumn("_vcum", F.sum("_vc").over(wv.rowsBetween(Window.unboundedPreceding, 0)))
    picked = located.join(in_bucket, [*keys, "_b"], "inner").filter(
        (F.col("_r") - F.col("_before") >= F.col("_vcum") - F.col("_vc")) & (F.col("_r") - F.col("_before") < F.col("_vcum"))
    ).select(*keys, "_r", "_v")

    out = targets
    for name in qs:
        lo = picked.select(*keys, F.col("_r").alias(f"{name}__lo"), F.col("_v").alias(f"{name}__vlo"))
        hi = picked.select(*keys, F.col("_r").alias(f"{name}__hi"), F.col("_v").alias(f"{name}__vhi"))
        out = out.join(lo, [*keys, f"{name}__lo"], "left").join(hi, [*keys, f"{name}__hi"], "left")
        frac = F.col(f"{name}__pos") - F.col(f"{name}__lo")
        out = out.withColumn(
            name,
            F.when(frac == 0, F.col(f"{name}__vlo")).otherwise(
                F.col(f"{name}__vlo") + frac * (F.col(f"{name}__vhi") - F.col(f"{name}__vlo"))
            ),
        )
    return out.select(*keys, "_n", *qs.keys())
