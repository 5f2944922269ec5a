"""Density clusters (DBSCAN) of rows with several numbers, without comparing all pairs.

Rows with equal numbers are one point with a weight.  Space is cut into cells
whose diagonal is the search radius, so points of one cell are neighbours:

1. Shifted copies of the grid settle most points in linear time.  A point is a
   core point if any of its cells holds enough weight, and core points that
   share a cell belong to one cluster.
2. What is left is settled exactly: points that no grid proved to be core, and
   cells near a cell of another cluster.  Only their neighbourhoods are compared,
   found by an equality join on the coarse position of cells.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.operators.components import connected_components
from clickguard.operators.ordering import global_rank
from clickguard.sources.scratch import stored

GRIDS = 8  # more grids leave less for the exact comparison


def standardized(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``x``, the array of ``columns`` with mean 0 and population deviation 1; a constant column is 0."""
    limits = rows.agg(*[f(c).alias(f"{n}_{i}") for i, c in enumerate(columns) for n, f in (("lo", F.min), ("hi", F.max), ("mean", F.avg), ("dev", F.stddev_pop))]).first()

    def scaled(i: int, c: str) -> Column:
        if limits[f"lo_{i}"] == limits[f"hi_{i}"]:
            return F.lit(0.0)
        return (F.col(c) - F.lit(limits[f"mean_{i}"])) / F.lit(limits[f"dev_{i}"])

    return rows.withColumn("x", F.array(*[scaled(i, c) for i, c in enumerate(columns)]))


def _within(eps: float, dims: int) -> Column:
    """Whether ``x`` and ``y`` lie within ``eps``."""
    return sum(((F.col("x")[i] - F.col("y")[i]) ** 2 for i in range(dims)), F.lit(0.0)) <= eps * eps


def _cell(dims: int, side: float, shift: float) -> Column:
    """The cell of ``x`` in a grid whose axes are moved by different parts of a side."""
    return F.array(*[F.floor((F.col("x")[i] / side) + (shift * (i + 1)) % 1.0) for i in range(dims)])


def density_clusters(rows: DataFrame, keys: list[str], columns: list[str], eps: float = 0.5, min_points: int = 5) -> DataFrame:
    """DBSCAN over the standardized ``columns``: (*keys, cluster, is_core).

    A row is core if ``min_points`` rows, itself included, lie within ``eps``.  Core
    rows within ``eps`` of each other share a cluster; clusters are numbered from 0
    by their first core row in the order of ``keys``.  Other rows take the lowest
    cluster among the core rows within ``eps``, or -1.
    """
    dims, side = len(columns), eps / math.sqrt(len(columns))
    rows = stored(standardized(rows, columns))
    points = rows.groupBy("x").agg(F.count("*").alias("weight"), F.min(F.struct(*keys)).alias("first"))
    points = stored(points.select(F.monotonically_increasing_id().alias("point"), "*", _cell(dims, side, 0.0).alias("cell")))

    # 1. Grids.  The golden ratio spreads their shifts.
    shifts = F.array(*[F.struct(F.lit(g).alias("grid"), _cell(dims, side, g * 0.6180339887).alias("at")) for g in range(GRIDS)])
    placed = stored(points.select("point", "cell", "weight", F.inline(shifts)))
    full = placed.groupBy("grid", "at").agg(F.sum("weight").alias("n")).where(F.col("n") >= min_points)
    proven = placed.join(full, ["grid", "at"], "left_semi")
    proven = stored(proven.select("point").distinct().withColumn("is_core", F.lit(True)))
    points = stored(points.join(proven, "point", "left").withColumn("is_core", F.coalesce("is_core", F.lit(False))))
    together = placed.join(proven, "point").groupBy("grid", "at").agg(F.min("cell").alias("b"))
    links = stored(placed.join(proven, "point").join(together, ["grid", "at"]).select(F.col("cell").alias("a"), "b").distinct())

    # 2a. Count the neighbours of all other points.
    cells = stored(points.select("cell").distinct())
    open_points = points.where("not is_core").select("point", "x", "cell")
    around = _near_cells(open_points.select("cell").distinct(), cells, dims)
    others = points.select(F.col("cell").alias("other"), F.col("point").alias("partner"), F.col("x").alias("y"), "weight", F.col("is_core").alias("partner_core"))
    pairs = stored(open_points.join(around, "cell").join(others, "other").where(_within(eps, dims)).select("point", "cell", "partner", "other", "weight", "partner_core"))
    found = stored(pairs.groupBy("point").agg(F.sum("weight").alias("n")).where(F.col("n") >= min_points).select("point"))
    late = found.withColumn("late", F.lit(True))
    points = stored(points.join(late, "point", "left").withColumn("is_core", F.col("is_core") | F.coalesce("late", F.lit(False))).drop("late"))
    partners = pairs.join(late.withColumnRenamed("point", "partner"), "partner", "left").where("partner_core or late").drop("late")
    partners = stored(partners)
    more = partners.join(found, "point", "left_semi").select(F.col("cell").alias("a"), F.col("other").alias("b")).distinct()
    links = stored(links.unionByName(more).unionByName(points.where("is_core").select(F.col("cell").alias("a"), F.col("cell").alias("b")).distinct()))

    # 2b. Join clusters that come within reach of each other anywhere.
    cells = stored(connected_components(links).select(F.col("node").alias("cell"), F.col("component").alias("cluster")))
    largest = cells.groupBy("cluster").count().orderBy(F.desc("count"), "cluster").limit(1).select("cluster")
    small = cells.join(F.broadcast(largest), "cluster", "left_anti")
    around = _near_cells(small.select("cell"), cells.select("cell"), dims)
    partner_cells = cells.select(F.col("cell").alias("other"), F.col("cluster").alias("other_cluster"))
    around = around.join(cells, "cell").join(partner_cells, "other").where("cluster <> other_cluster")
    core = points.where("is_core")
    close = around.join(core.select("cell", "x"), "cell").join(core.select(F.col("cell").alias("other"), F.col("x").alias("y")), "other")
    bridges = stored(close.where(_within(eps, dims)).select(F.col("cluster").alias("a"), F.col("other_cluster").alias("b")).distinct())
    merged = connected_components(bridges).select(F.col("node").alias("cluster"), "component")
    cells = stored(cells.join(merged, "cluster", "left").select("cell", F.coalesce("component", "cluster").alias("cluster")))

    # Number the clusters and let the other points join them.
    core = points.where("is_core").join(cells, "cell")
    numbers = global_rank(core.groupBy("cluster").agg(F.min("first").alias("first")), [F.col("first")], "number")
    numbers = stored(cells.join(numbers, "cluster").select("cell", (F.col("number") - 1).alias("number")))
    borders = partners.join(numbers.withColumnRenamed("cell", "other"), "other").groupBy("point").agg(F.min("number").alias("border"))
    number = F.coalesce(F.when(F.col("is_core"), F.col("number")), F.col("border"), F.lit(-1).cast("bigint"))
    points = points.join(numbers, "cell", "left").join(borders, "point", "left").select("x", number.alias("cluster"), "is_core")
    return rows.select(*keys, "x").join(points, "x").select(*keys, "cluster", "is_core")


def _near_cells(some: DataFrame, cells: DataFrame, dims: int) -> DataFrame:
    """Pairs (cell, other) of ``some`` and all ``cells`` that can hold points within a cell's diagonal.

    Such cells are at most ``reach`` apart on every axis.  They are joined on
    their blocks of that size along the three axes that tell most cells apart.
    """
    reach = math.isqrt(dims) + 1
    block = [F.floor(F.col("cell")[i] / reach) for i in range(dims)]
    sizes = cells.select(F.posexplode(F.array(*block)).alias("axis", "block")).groupBy("axis", "block").count()
    crowding = sizes.groupBy("axis").agg(F.sum(F.col("count") * F.col("count")).alias("pairs")).orderBy("pairs", "axis")
    axes = [row["axis"] for row in crowding.limit(3).collect()]
    names = [f"block_{i}" for i in axes]
    around = F.array(*[F.struct(*[F.lit(step).alias(n) for n, step in zip(names, steps)]) for steps in itertools.product((-1, 0, 1), repeat=len(axes))])
    left = some.select("cell", F.inline(around)).withColumns({n: F.col(n) + block[i] for n, i in zip(names, axes)})
    right = cells.select(F.col("cell").alias("other"), *[block[i].alias(n) for n, i in zip(names, axes)])
    # A fixed number of tasks: the tables are small, but their join is long work.
    tasks = int(cells.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs = left.repartition(tasks, *names).join(right.repartition(tasks, *names).hint("shuffle_hash"), names)
    gaps = [F.abs(F.col("cell")[i] - F.col("other")[i]) for i in range(dims)]
    apart = sum((F.when(g > 1, (g - 1) * (g - 1)).otherwise(0) for g in gaps), F.lit(0))
    return stored(pairs.where(apart <= dims).select("cell", "other"))
