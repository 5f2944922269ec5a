"""The trie of conversation beginnings, to see which turns many conversations share.

Serving and training can reuse the work on a shared beginning.  Each distinct
beginning of ``d`` turns is a node at depth ``d``; the root is the empty
beginning.  A node's digest chains its parent's digest with its last turn.

A count-min sketch of all digests screens them: an estimate of one proves that a
single conversation has the beginning, so its row is finished where it lies.
Only the rest is shuffled for exact grouping, as digests without any text.  The
sketch grows with the input up to ``MAX_COUNTERS`` bytes a row of counters; past
that it proves fewer beginnings and more rows are shuffled, with equal results.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.stored import stored

SKETCH_ROWS = 2
MIN_COUNTERS, MAX_COUNTERS = 1 << 16, 1 << 25
SEGMENT = 1 << 20  # counters that are merged and sent together
SKETCH_TASKS = 64  # each builds a whole sketch
CHUNK_IDS = 50_000  # ids that one task joins to text before they are hashed
ROOT = bytes(16)
PREFIXES = "conv_id long, depth int, prefix binary, parent binary, bytes long, last boolean"


def _digest(role: Column, text: Column) -> Column:
    """Sixteen bytes that tell turns apart."""
    whole = F.concat_ws(":", F.length(role).cast("string"), F.concat(role, text))
    return F.substring(F.unhex(F.sha2(whole, 256)), 1, 16)


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every beginning of each conversation; rows come sorted by conversation, its rootless row first."""
    schema = pa.schema([("conv_id", pa.int64()), ("depth", pa.int32()), ("prefix", pa.binary()), ("parent", pa.binary()), ("bytes", pa.int64()), ("last", pa.bool_())])
    held = None  # the newest row, until the next one tells whether its conversation goes on
    for batch in batches:
        rows = []
        for conv, digest, size in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "bytes"))):
            if held is not None and held[0] == conv:
                if digest is None:
                    continue
                rows.append((*held, False))
                held = (conv, held[1] + 1, hashlib.blake2b(held[2] + digest, digest_size=16).digest(), held[2], size)
            else:
                if held is not None:
                    rows.append((*held, True))
                held = (conv, 0, ROOT, None, 0)
                if digest is not None:
                    rows.append((*held, False))
                    held = (conv, 1, hashlib.blake2b(ROOT + digest, digest_size=16).digest(), ROOT, size)
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
    if held is not None:
        yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip((*held, True), schema)], schema=schema)


def _cells(digests: pa.Array, counters: int) -> np.ndarray:
    """The counter of every digest in each row of the sketch; nulls count as the root."""
    codes = np.frombuffer(b"".join(digests.fill_null(ROOT).to_pylist()), dtype="<u8").reshape(-1, 2)
    return (codes % np.uint64(counters)).astype(np.int64).T[:SKETCH_ROWS]


def _sketch(prefixes: DataFrame, counters: int) -> np.ndarray:
    """Counters of all digests, each stopping at two: ``SKETCH_ROWS`` x ``counters`` bytes, whatever the input."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch = np.zeros((SKETCH_ROWS, counters), np.uint8)
        for batch in batches:
            for row, cells in zip(sketch, _cells(batch.column("prefix"), counters)):
                found, times = np.unique(cells, return_counts=True)
                row[found] = np.minimum(row[found] + np.minimum(times, 2), 2)
        flat = sketch.reshape(-1)
        for at in range(0, flat.size, SEGMENT):
            yield pa.RecordBatch.from_pydict({"segment": [at], "counts": [zlib.compress(flat[at : at + SEGMENT].tobytes(), 1)]})

    def merge(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for counts in batch.column("counts").to_pylist():
                part = np.frombuffer(zlib.decompress(counts), np.uint8)
                total = part if total is None else np.minimum(total + part, 2)
        yield pa.RecordBatch.from_pydict({"segment": [key[0].as_py()], "counts": [zlib.compress(total.tobytes(), 1)]})

    parts = prefixes.select("prefix").coalesce(SKETCH_TASKS).mapInArrow(count, "segment long, counts binary")
    merged = parts.groupBy("segment").applyInArrow(merge, "segment long, counts binary").collect()
    whole = b"".join(zlib.decompress(bytes(r["counts"])) for r in sorted(merged, key=lambda r: r["segment"]))
    return np.frombuffer(whole, np.uint8).reshape(SKETCH_ROWS, counters)


def _screened(prefixes: DataFrame) -> DataFrame:
    """Add ``single`` and ``parent_single``: whether the sketch proves that one conversation alone begins so."""
    rows = prefixes.count()
    counters = int(min(max(MIN_COUNTERS, 1 << (8 * rows).bit_length()), MAX_COUNTERS))
    sketch = prefixes.sparkSession.sparkContext.broadcast(_sketch(prefixes, counters) if rows else None)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in (("single", "prefix"), ("parent_single", "parent")):
                counts = [row[cells] for row, cells in zip(sketch.value, _cells(batch.column(column), counters))]
                batch = batch.append_column(name, pa.array(np.minimum.reduce(counts) == 1))
            yield batch

    found = prefixes.mapInArrow(screen, f"{PREFIXES}, single boolean, parent_single boolean")
    # The root is always grouped, and its children are always counted.
    return found.withColumns({"single": F.col("single") & (F.col("depth") > 0), "parent_single": F.col("parent_single") & (F.col("depth") > 1)})


def _ends_hashes(ends: DataFrame) -> DataFrame:
    """(prefix, ends_sha256): the hash of the sorted, comma-joined ids of each node's ``ends(prefix, conv_id)``.

    A node may hold most conversations: ranges of its ids become text in separate
    tasks, and the hash then streams over a few long texts.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, ids = None, []
        for batch in batches:
            out = []
            for key, conv in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist()):
                if ids and (key != prefix or len(ids) == CHUNK_IDS):
                    out.append((prefix, ids[0], ",".join(map(str, ids))))
                    ids = []
                prefix = key
                ids.append(conv)
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["prefix", "first", "ids"])
        if ids:
            yield pa.RecordBatch.from_pydict({"prefix": [prefix], "first": [ids[0]], "ids": [",".join(map(str, ids))]})

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, state = None, None
        for batch in batches:
            out = []
            for key, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist()):
                if key == prefix:
                    state.update(b"," + ids.encode())
                else:
                    if state:
                        out.append((prefix, state.hexdigest()))
                    prefix, state = key, hashlib.sha256(ids.encode())
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["prefix", "ends_sha256"])
        if state:
            yield pa.RecordBatch.from_pydict({"prefix": [prefix], "ends_sha256": [state.hexdigest()]})

    texts = ends.repartitionByRange("prefix", "conv_id").sortWithinPartitions("prefix", "conv_id").mapInArrow(join, "prefix binary, first long, ids string")
    return texts.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(digest, "prefix binary, ends_sha256 string")


def _with_parent(rows: DataFrame, nodes: DataFrame, total: int) -> DataFrame:
    """Add ``parent_conv_id``, the smallest member of the parent.

    Parents of very many children are at most ``total / often`` nodes, under
    140,000 rows: they are sent to every task, the others joined by a shuffle.
    """
    often = max(1000, total >> 17)
    parents = nodes.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    busy = F.broadcast(parents.where(F.col("n_children") > often).drop("n_children"))
    others = parents.where(F.col("n_children") <= often).drop("n_children")
    spread = rows.join(busy, "parent", "left_anti").join(others.hint("merge"), "parent", "left")
    return rows.join(busy, "parent").unionByName(spread)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of the conversations in ``turns(conv_id, turn, role, text)``.

    * Turns are taken in order of ``turn``, null first; equal ones by role, then
      by a digest.  Repeated rows are turns of their own.  A null role or text is
      empty.  Rows without ``conv_id`` are left out, other columns ignored.
    * ``conversations(conv_id)`` may name more conversations; those without any
      turn belong to the root alone.  Without conversations there is no root.
    * A very long text is hashed once and not shuffled.  A conversation of very
      many turns streams through one task.

    Returned: ``conv_id``, the smallest id among those that begin so; ``depth``;
    ``parent_conv_id``; ``n_convs``; ``n_children``; ``n_leaves``, the childless
    nodes below, itself included; ``saved_bytes``, the bytes of turns in the
    subtree that reuse of shared ones saves; ``ends_sha256``, the hash of the
    sorted, comma-joined ids that end here.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", "turn", role.alias("role"), _digest(role, text).alias("digest"), F.octet_length(text).cast("long").alias("bytes"))
    if conversations is not None:
        named = conversations.select("conv_id", *[F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]])
        rows = rows.unionByName(named)
    rows = rows.where("conv_id is not null").withColumn("conv_id", F.col("conv_id").cast("long"))
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.col("digest").isNotNull(), F.asc_nulls_first("turn"), "role", "digest")
    prefixes = stored(rows.select("conv_id", "digest", "bytes").mapInArrow(_chain, PREFIXES))
    seen = stored(_screened(prefixes))

    # Exact groups of the beginnings that may be shared.
    shared, single = seen.where("not single"), seen.where("single")
    nodes = stored(shared.groupBy("prefix", "parent", "depth", "bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")))
    below = single.where("not parent_single")
    children = nodes.select("parent").unionByName(below.select("parent")).where("parent is not null")
    children = children.groupBy(F.col("parent").alias("prefix")).agg(F.count("*").alias("n_children"))
    nodes = stored(nodes.join(children, "prefix", "left").withColumn("n_children", F.coalesce("n_children", F.lit(0))))

    # Each node's own leaf and savings lie on the path of its smallest member, which sums them towards the root.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved"), (F.col("n_children") == 0).cast("long").alias("leaf"))
    paths = shared.select("conv_id", "depth", "prefix").join(own.hint("merge"), ["conv_id", "depth"], "left")
    tips = single.where("last").select("conv_id", "depth", F.lit(None).cast("binary").alias("prefix"), F.lit(0).cast("long").alias("saved"), F.lit(1).cast("long").alias("leaf"))
    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    summed = paths.unionByName(tips).select("prefix", F.sum("saved").over(upwards).alias("saved"), F.sum("leaf").over(upwards).alias("leaf"))
    sums = summed.where("prefix is not null").groupBy("prefix").agg(
        F.coalesce(F.sum("leaf"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes")
    )
    hashes = _ends_hashes(shared.where("last").select("prefix", "conv_id"))
    none, itself = F.sha2(F.lit(""), 256), F.sha2(F.col("conv_id").cast("string"), 256)
    nodes = stored(nodes.join(sums, "prefix").join(hashes, "prefix", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", none)))

    alone = {
        "n_convs": F.lit(1).cast("long"), "n_children": F.when(F.col("last"), 0).otherwise(1).cast("long"), "n_leaves": F.lit(1).cast("long"),
        "saved_bytes": F.lit(0).cast("long"), "ends_sha256": F.when(F.col("last"), itself).otherwise(none),
    }
    columns = ["conv_id", "depth", "parent", *alone]
    inner = nodes.where("depth > 0").select(columns).unionByName(below.withColumns(alone).select(columns))
    inner = _with_parent(inner, nodes, seen.count()).withColumn("parent_conv_id", F.coalesce("parent_conv_id", "conv_id"))
    root = nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    tails = single.where("parent_single").withColumns(alone).withColumn("parent_conv_id", F.col("conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *alone]
    return root.select(columns).unionByName(inner.select(columns)).unionByName(tails.select(columns))
