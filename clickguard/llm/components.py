"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.stored import stored


def _nearest(links: DataFrame) -> DataFrame:
    """Links with ``low``, the smallest node among ``u`` and its partners."""
    lowest = links.groupBy("u").agg(F.min("v").alias("low"))
    return links.join(lowest, "u").select("u", "v", F.least("u", "low").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links(a, b)``; a component is named by its smallest node.

    Rounds of linking each node's larger, then its smaller partners to the
    smallest node it sees turn every component into a star.  A node's partners
    are never gathered: the smallest is an aggregate, and a hot node's links stay
    separate rows that adaptive execution can split.
    """
    ends = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges, before = stored(ends.where("u <> v").distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct()
            )
        before = state
        both = edges.union(edges.select("v", "u"))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        near = _nearest(large)
        small = near.select("u", F.col("low").alias("v")).union(near.select("v", "low").where("v <> low"))
        edges = stored(small.distinct())
