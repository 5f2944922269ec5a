"""Exact search for the highest inner products, by vector approximations.

Every vector also has an approximation: the number of the cell that each of its
components lies in, one byte a component.  A scan of the cells bounds each score
from above and below.  The vectors themselves are then read in order of their
upper bound, until that bound is under the k-th best score found: the rest
cannot be among the results, which are therefore exact.

Work is a grid.  Queries form groups of bounded size, vectors are dealt over a
few parts, and each task streams one part past one group.  Vectors travel once
for every ``GROUP_QUERIES`` queries, in blocks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clickguard.llm.stored import stored

GROUP_QUERIES = 1 << 17  # queries whose results one task holds: about 100 MB at 20 results and 64 components
BLOCK = 4096  # vectors that are scanned at once
SCAN_QUERIES = 512  # queries that are scanned at once
STEP = 32  # vectors read before the next look at the bounds
BLOCKS = "width int, kind string, ids binary, vectors binary, cells binary, cell_size long"
LOWEST = -np.iinfo(np.int64).max  # stands for no result


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack rows of (id, vector) into blocks with their cells; shorter vectors end in zeros."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK):
            part = batch.slice(at, BLOCK)
            lists = part.column("vector")
            sizes = np.diff(lists.offsets.to_numpy())
            vectors = np.zeros((len(sizes), sizes.max()), np.int64)
            vectors[np.arange(sizes.max()) < sizes[:, None]] = lists.flatten().to_numpy()
            # The smallest cells, at least two wide, whose numbers fit in a byte.
            shift = max(1, int(np.abs(vectors).max()).bit_length() - 7)
            kind = np.min_scalar_type(-1 - int(np.abs(vectors).max()))
            yield pa.RecordBatch.from_pydict({
                "width": pa.array([vectors.shape[1]], pa.int32()),
                "kind": [kind.str],
                "ids": [part.column("id").to_numpy().tobytes()],
                "vectors": [vectors.astype(kind).tobytes()],
                "cells": [(vectors >> shift).astype(np.int8).tobytes()],
                "cell_size": pa.array([1 << shift], pa.int64()),
            })


def _widened(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, max(0, width - vectors.shape[1]))))


class _Best:
    """The best ``k`` results so far of a group of queries."""

    def __init__(self, k: int):
        self.k, self.parts = k, []
        self.ids = None

    def add_queries(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.parts.append((ids, vectors))

    def _start(self) -> None:
        width = max(v.shape[1] for _, v in self.parts)
        self.ids = np.concatenate([i for i, _ in self.parts])
        self.queries = np.concatenate([_widened(v, width) for _, v in self.parts])
        self.scores = np.full((len(self.ids), self.k), LOWEST)
        self.found = np.full((len(self.ids), self.k), np.iinfo(np.int64).max)
        self.parts = []

    def scan(self, ids: np.ndarray, vectors: np.ndarray, cells: np.ndarray, size: int) -> None:
        """Take in one block of vectors."""
        if self.parts:
            self._start()
        if self.ids is None:
            return  # a group without queries
        width = max(self.queries.shape[1], vectors.shape[1])
        self.queries, vectors = _widened(self.queries, width), _widened(vectors, width)
        cells = _widened(cells, width).astype(np.float64).T * size
        for at in range(0, len(self.ids), SCAN_QUERIES):
            queries = self.queries[at : at + SCAN_QUERIES]
            base = queries.astype(np.float64) @ cells
            # A component lies up to size - 1 above its cell's border.
            upper = base + (size - 1) * np.maximum(queries, 0).sum(axis=1)[:, None]
            kth = self.scores[at : at + SCAN_QUERIES, -1]
            for i in np.flatnonzero(upper.max(axis=1) >= kth):
                self._read(at + i, upper[i], ids, vectors)

    def _read(self, query: int, upper: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Read exact vectors by falling upper bound until no other can be among the best."""
        scores, found = self.scores[query], self.found[query]
        rest = np.flatnonzero(upper >= scores[-1])
        size = STEP
        while len(rest):
            if len(rest) > size:
                order = np.argpartition(-upper[rest], size - 1)
                now, rest = rest[order[:size]], rest[order[size:]]
            else:
                now, rest = rest, rest[:0]
            now = now[ids[now] != self.ids[query]]
            scores = np.concatenate([scores, vectors[now] @ self.queries[query]])
            found = np.concatenate([found, ids[now]])
            best = np.lexsort((found, -scores))[: self.k]
            scores, found = scores[best], found[best]
            rest = rest[upper[rest] >= scores[-1]]
            size *= 2
        self.scores[query], self.found[query] = scores, found

    def results(self) -> Iterator[pa.RecordBatch]:
        if self.ids is None:
            return
        for at in range(0, len(self.ids), BLOCK):
            scores, found = self.scores[at : at + BLOCK], self.found[at : at + BLOCK]
            real = scores > LOWEST
            queries = np.repeat(self.ids[at : at + BLOCK], real.sum(axis=1))
            yield pa.RecordBatch.from_pydict({"query_id": queries, "id": found[real], "score": scores[real]})


def top_scores(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """For each query, the ``k`` rows of ``vectors`` with the highest inner product: (query_id, rank, id, score).

    Both tables hold ``id`` and ``vector``, an array of whole numbers; other
    columns are ignored.  Equal scores rank by the smaller id, and rows with the
    query's own id are left out.  Queries with fewer candidates have fewer rows.
    Rows without an id, without a vector or with a null component take no part.
    Shorter vectors count as if they ended in zeros.  A repeated row is a candidate
    of its own; a repeated query id is answered once, for its smallest vector.
    Scores are exact while their terms add up to less than 2^53 in size.
    """
    usable = F.col("id").isNotNull() & F.coalesce((F.size("vector") > 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    kept = [df.where(usable).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector")) for df in (vectors, queries)]
    # Stored, so that a repeated task deals the same blocks to the same cells.
    candidates = stored(kept[0].mapInArrow(_blocks, BLOCKS))
    queries = stored(kept[1].groupBy("id").agg(F.min("vector").alias("vector")))
    groups = max(1, -(-queries.count() // GROUP_QUERIES))
    parts = max(1, -(-2 * vectors.sparkSession.sparkContext.defaultParallelism // groups))
    cells = _dealt(queries.mapInArrow(_blocks, BLOCKS), groups, F.col("own") * parts + F.col("other"), parts, False)
    cells = cells.unionByName(_dealt(candidates, parts, F.col("other") * parts + F.col("own"), groups, True))
    cells = cells.repartitionByRange(groups * parts, "cell").sortWithinPartitions("cell", "is_vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, best = None, _Best(k)
        for batch in batches:
            for at in range(batch.num_rows):
                (row,) = batch.slice(at, 1).to_pylist()
                if row["cell"] != cell:
                    yield from best.results()
                    cell, best = row["cell"], _Best(k)
                ids = np.frombuffer(row["ids"], np.int64)
                block = np.frombuffer(row["vectors"], row["kind"]).reshape(len(ids), row["width"]).astype(np.int64)
                if row["is_vector"]:
                    best.scan(ids, block, np.frombuffer(row["cells"], np.int8).reshape(block.shape), row["cell_size"])
                else:
                    best.add_queries(ids, block)
        yield from best.results()

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    found = cells.mapInArrow(search, "query_id long, id long, score long").withColumn("rank", F.row_number().over(best))
    return found.where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def _dealt(blocks: DataFrame, own: int, cell: Column, copies: int, is_vector: bool) -> DataFrame:
    """Deal blocks over ``own`` rows or columns of the grid and copy each to all its ``copies`` cells."""
    turn = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
    dealt = blocks.select("*", (turn % own).alias("own"), F.lit(is_vector).alias("is_vector"))
    return dealt.select("*", F.explode(F.sequence(F.lit(0), F.lit(copies - 1))).alias("other")).withColumn("cell", cell).drop("own", "other")
