"""Groups of machines and accounts under one control: IPs in lockstep, and risk spread from known rings."""

from __future__ import annotations

import itertools
import json
import math
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickguard.operators.identity import parse_event_time
from clickguard.sources.scratch import stored
from clickguard.sources.store import list_names, read_text, write_text

LISTED_SLOTS = 64  # sets of at most so many slots are compared where they meet
BLOCK_LINKS = 1 << 19  # links of the risk graph that are held at once, about


def lockstep_ips(enriched: DataFrame, min_shared: int = 3, min_similarity: float = 0.3) -> DataFrame:
    """Pairs of IP codes that clicked the same ads on the same days: (ip_a, ip_b, shared, similarity).

    An IP's slots are its distinct (ad, UTC day), in one order for all: the rarest
    first.  IPs alike enough agree in one of their first slots, which leave out as
    many of the busiest as they must share less one.  So IPs meet in rare slots, and
    none is missed.  Small sets bring their slots along and are compared on the
    spot, at the first slot they share; for large ones, of which there are few,
    slots are joined again.  IPs with equal slots are compared once for all.
    """
    day = F.to_date(parse_event_time("click_time"))
    clicks = enriched.where("ip is not null and ad_id is not null").select("ip", "ad_id", day.alias("day")).where("day is not null")
    slots = stored(clicks.distinct().select("ip", F.xxhash64("ad_id", "day").alias("slot")))
    marks = [F.count("*").alias("size"), F.sum(F.col("slot").cast("decimal(38,0)")).alias("total"), F.bit_xor(F.xxhash64("slot")).alias("mark")]
    signed = slots.groupBy("ip").agg(*marks).where(F.col("size") >= min_shared)
    signed = stored(signed.select("ip", "size", F.xxhash64("size", "total", "mark").alias("set")))
    sets = signed.groupBy("set").agg(F.min("ip").alias("ip"), F.first("size").alias("size"))

    holders = slots.groupBy("slot").agg(F.count("*").alias("holders")).where("holders > 1")
    held = slots.join(sets, "ip").join(holders, "slot", "left").withColumn("holders", F.coalesce("holders", F.lit(1)))
    place = F.row_number().over(Window.partitionBy("set").orderBy("holders", "slot"))
    held = stored(held.withColumn("place", place).where("holders > 1").select("set", "size", "slot", "place"))
    least = F.greatest(F.lit(min_shared), F.ceil(F.lit(min_similarity) * F.col("size") - 1e-9))
    first = held.where(F.col("place") <= F.col("size") - least + 1)
    listed = held.where(F.col("size") <= LISTED_SLOTS).groupBy("set").agg(F.sort_array(F.collect_list(F.struct("place", "slot")))["slot"].alias("slots"))
    small, large = first.join(listed, "set"), first.where(F.col("size") > LISTED_SLOTS)

    def met(some: DataFrame, others: DataFrame) -> DataFrame:
        others = others.select("slot", *[F.col(c).alias(f"{c}_b") for c in others.columns if c != "slot"])
        # What they can share from their first common slot on must be enough.
        most = F.least(F.col("size") - F.col("place"), F.col("size_b") - F.col("place_b")) + 1
        enough = (most >= min_shared) & (most >= min_similarity * (F.col("size") + F.col("size_b") - most) - 1e-9)
        return some.join(others, "slot").where(enough)

    common = F.array_intersect("slots", "slots_b")
    shared = met(small, small).where((F.col("set") < F.col("set_b")) & (F.get(common, F.lit(0)) == F.col("slot")) & (F.size(common) >= min_shared))
    shared = shared.select("set", "set_b", "size", "size_b", F.size(common).cast("long").alias("shared"))
    found = met(large, first).where((F.col("size_b") <= LISTED_SLOTS) | (F.col("set") < F.col("set_b"))).select("set", "size", "set_b", "size_b").distinct()
    counted = stored(found).join(held.select("set", "slot"), "set").join(held.select(F.col("set").alias("set_b"), "slot"), ["set_b", "slot"])
    counted = counted.groupBy("set", "set_b", "size", "size_b").agg(F.count("*").alias("shared"))
    same = sets.select("set", F.col("set").alias("set_b"), "size", F.col("size").alias("size_b"), F.col("size").alias("shared"))
    similarity = F.col("shared") / (F.col("size") + F.col("size_b") - F.col("shared"))
    pairs = shared.unionByName(counted).unionByName(same).withColumn("similarity", similarity)
    pairs = pairs.where((F.col("shared") >= min_shared) & (F.col("similarity") >= min_similarity))

    members = signed.select("set", "ip")
    named = pairs.join(members.toDF("set", "a"), "set").join(members.toDF("set_b", "b"), "set_b")
    named = named.where((F.col("set") != F.col("set_b")) | (F.col("a") < F.col("b")))
    return named.select(F.least("a", "b").alias("ip_a"), F.greatest("a", "b").alias("ip_b"), "shared", "similarity")


def known_ring_nodes(enriched: DataFrame, known_until) -> DataFrame:
    """(node): IPs of labelled ring clicks before ``known_until``, a timestamp column."""
    known = (F.col("fraud_cluster_id") > 0) & (parse_event_time("click_time") < known_until)
    return enriched.where(known & F.col("ip").isNotNull()).select(F.concat(F.lit("ip:"), F.col("ip").cast("string")).alias("node")).distinct()


def _walk(edges: DataFrame, known: DataFrame, put) -> dict:
    """Tables of the graph for ``spread_risk``, written by ``put``: its nodes, its links in blocks, and the first values.

    Nodes get 64-bit hashes as numbers, drawn again if two names share one.  The
    blocks are built around ``dst`` nodes, each whole in one block, and keep those
    of one ``src`` node together unless it has very many.
    """
    ends = edges.select("weight", F.inline(F.array(*[F.struct(F.col(c).alias("node"), F.lit(c == "src").alias("is_src")) for c in ("src", "dst")])))
    nodes = ends.groupBy("node").agg(F.sum("weight").cast("double").alias("total"), F.bool_or("is_src").alias("is_src"), F.bool_or(~F.col("is_src")).alias("is_dst"))
    nodes = stored(nodes.join(known.withColumn("is_known", F.lit(True)), "node", "left").withColumn("is_known", F.coalesce("is_known", F.lit(False))))
    size, starts, mixed = nodes.agg(F.count("*"), F.count_if("is_known"), F.count_if(F.col("is_src") & F.col("is_dst"))).first()
    seed = next(n for n in itertools.count() if nodes.select(F.xxhash64(F.lit(n), "node").alias("id")).distinct().count() == size)
    start = F.when(F.col("is_known"), 1.0 / max(starts, 1)).otherwise(0.0)
    nodes = nodes.withColumns({"id": F.xxhash64(F.lit(seed), "node"), "start": start})

    links = edges.select(F.xxhash64(F.lit(seed), "src").alias("a"), F.xxhash64(F.lit(seed), "dst").alias("b"), F.col("weight").cast("double").alias("weight"))
    if mixed:  # every node then stands on both sides
        links = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"), "weight"))
        nodes = nodes.withColumns({"is_src": F.lit(True), "is_dst": F.lit(True)})
    rows = edges.count() * (2 if mixed else 1)
    busy = links.groupBy("a").count().where(F.col("count") > max(1000, rows >> 17)).select("a", F.lit(True).alias("busy"))
    tasks = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks = max(3 * tasks, rows // BLOCK_LINKS)
    whole = Window.partitionBy("b")
    home = F.coalesce(F.min(F.when(F.col("busy").isNull(), F.col("a"))).over(whole), F.col("b"))
    links = links.join(F.broadcast(busy), "a", "left").select(
        F.pmod(F.xxhash64(home), F.lit(blocks)).cast("int").alias("block"), "a", "b", "weight", (F.col("weight") / F.sum("weight").over(whole)).alias("back")
    )
    links = links.join(nodes.where("is_dst and is_known").select(F.col("id").alias("b"), "start"), "b", "left").withColumn("start", F.coalesce("start", F.lit(0.0)))
    at = {"nodes": put(nodes), "links": put(links), "mixed": bool(mixed), "starts": starts, "round": 0, "omega": 0.0}
    met = edges.sparkSession.read.parquet(at["links"]).groupBy(F.col("a").alias("id")).agg(F.collect_set("block").alias("blocks"))
    values = nodes.where("is_src").select("id", "total", "start", F.col("start").alias("now"), F.lit(0.0).alias("before"))
    return at | {"values": put(values.join(met, "id"))}


def _steps(links: DataFrame, values: DataFrame, restart: float, there_and_back: bool) -> DataFrame:
    """(id, moved): what one step from the ``src`` nodes brings to the ``dst`` nodes, or a second one back to the ``src`` nodes."""

    def move(links: pa.Table, values: pa.Table) -> pa.Table:
        a, b, weight, back, start = (links.column(c).to_numpy() for c in ("a", "b", "weight", "back", "start"))
        ids, flow = values.column("id").to_numpy(), values.column("flow").to_numpy()
        order = np.argsort(ids)
        place = order[np.searchsorted(ids, a, sorter=order)]
        names, first, code = np.unique(b, return_index=True, return_inverse=True)
        reached = (1 - restart) * np.bincount(code, weight * flow[place]) + restart * start[first]
        if not there_and_back:
            return pa.table({"id": names, "moved": reached})
        return pa.table({"id": ids, "moved": np.bincount(place, back * reached[code], len(ids))})

    sent = values.select(F.explode("blocks").alias("block"), "id", (F.col("now") / F.col("total")).alias("flow"))
    return links.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(move, "id long, moved double")


def spread_risk(edges: DataFrame, known: DataFrame, folder: str, restart: float = 0.15, tolerance: float = 1e-10) -> DataFrame:
    """Long-run shares of a random walk that keeps returning to ``known(node)``: (node, is_known, risk, lift).

    ``edges(src, dst, weight)`` are undirected and read several times; half the work is saved if no node is
    both a ``src`` and a ``dst``.  A round takes two steps, to the ``dst`` nodes and
    back, so only values of ``src`` nodes are kept and moved; the links stay where
    they are.  Chebyshev's weights, which mix in the round before, need the fewest
    rounds.  These are stored in ``folder``; a stopped run goes on from the last one.
    """
    spark = edges.sparkSession

    def put(df: DataFrame) -> str:
        path = f"{folder}/tables/{uuid.uuid4().hex}"
        df.write.parquet(path)
        return path

    records = sorted(n for n in list_names(spark, f"{folder}/walk") if n.endswith(".json"))
    at = json.loads(read_text(spark, f"{folder}/walk/{records[-1]}")) if records else _walk(edges, known, put)
    # Two steps shrink a value by up to pace * pace and never turn its sign: the weights are for that range.
    pace = 1 - restart
    middle = 1 - pace * pace / 2
    spread = (1 - middle) / middle
    rounds = math.ceil(math.log(tolerance) / math.log(spread / (1 + math.sqrt(1 - spread * spread)))) if at["starts"] else 0
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    links = spark.read.parquet(at["links"]).repartition(tasks, "block").sortWithinPartitions("block").persist()
    try:
        while at["round"] < rounds:
            at["round"] += 1
            at["omega"] = {1: 1.0, 2: 2 / (2 - spread * spread)}.get(at["round"]) or 1 / (1 - spread * spread * at["omega"] / 4)
            values = spark.read.parquet(at["values"])
            moved = _steps(links, values, restart, there_and_back=True).groupBy("id").agg(F.sum("moved").alias("moved"))
            change = F.lit(restart) * F.col("start") + F.lit(pace) * F.col("moved") - F.col("now")
            mixed = F.lit(at["omega"]) * (F.col("now") + change / F.lit(middle) - F.col("before")) + F.col("before")
            at["values"] = put(values.join(moved, "id").select("id", "total", "start", mixed.alias("now"), F.col("now").alias("before"), "blocks"))
            write_text(spark, f"{folder}/walk/{at['round']:06d}-{uuid.uuid4().hex}.json", json.dumps(at))
        values = spark.read.parquet(at["values"])
        risks = values.select("id", "now")
        if not at["mixed"]:
            risks = risks.unionByName(_steps(links, values, restart, there_and_back=False).toDF("id", "now"))
        risks = stored(risks)
    finally:
        links.unpersist()

    nodes = spark.read.parquet(at["nodes"])
    all_risks, all_totals = risks.agg(F.sum("now")).first()[0], nodes.agg(F.sum("total")).first()[0]
    risk = F.greatest(F.col("now"), F.lit(0.0)) / F.lit(all_risks or 1.0)
    return nodes.join(risks, "id").select("node", "is_known", risk.alias("risk"), (risk / (F.col("total") / F.lit(all_totals or 1.0))).alias("lift"))
