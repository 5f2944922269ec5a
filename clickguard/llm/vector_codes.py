"""Short codes for vectors, from codebooks learned part by part.

Every vector is cut into equal parts, and each part position has a codebook of
entries.  A vector's code names the nearest entry of each of its parts.  The
codebooks are refined by rounds of assigning parts and averaging the members of
each entry.

The members of an entry live together: rows are partitioned by (position,
entry, salt), where the salt spreads an entry that many parts share.  A round
scans the members in place, their owners add them up, and only parts that
change their entry are shuffled to their new owner.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.stored import stored

OWNER_MEMBERS = 1 << 13  # parts that one owner holds at most, about, if all vectors share an entry
OWNER = ("position", "entry", "salt")


def _assigned(members: DataFrame, books: np.ndarray) -> DataFrame:
    """Add ``nearest``, the nearest entry of each part (the first of equals), and ``error``, its squared distance."""
    width = books.shape[2]
    sizes = (books * books).sum(axis=2)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            position = batch.column("position").to_numpy()
            parts = np.stack([batch.column(f"x{i}").to_numpy() for i in range(width)], axis=1)
            nearest, error = np.zeros(len(parts), np.int32), np.zeros(len(parts), np.int64)
            for p in np.unique(position):
                rows = np.flatnonzero(position == p)
                part = parts[rows].astype(np.float64)
                # Whole numbers: exact in doubles.
                distance = sizes[p] - 2 * (part @ books[p].T.astype(np.float64))
                nearest[rows] = distance.argmin(axis=1)
                error[rows] = (distance.min(axis=1) + (part * part).sum(axis=1)).astype(np.int64)
            yield batch.append_column("nearest", pa.array(nearest)).append_column("error", pa.array(error))

    names = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in members.schema.fields)
    return members.mapInArrow(assign, f"{names}, nearest int, error long")


def _averages(members: DataFrame, books: np.ndarray) -> np.ndarray:
    """Each entry's average member, rounded down; entries without members stay.

    Owners add up their members where they lie, so only sums are shuffled, and
    one row an entry reaches the driver.
    """
    width = books.shape[2]
    sums = members.groupBy(*OWNER).agg(F.count("*").alias("n"), *[F.sum(f"x{i}").alias(f"x{i}") for i in range(width)])
    totals = sums.groupBy("position", "entry").agg(*[F.sum(c).alias(c) for c in ("n", *[f"x{i}" for i in range(width)])])
    averages = books.copy()
    for row in totals.collect():
        averages[row["position"], row["entry"]] = [row[f"x{i}"] // row["n"] for i in range(width)]
    return averages


def _to_owners(parts: DataFrame) -> DataFrame:
    """Move parts to the owner of their nearest entry."""
    return parts.withColumn("entry", F.col("nearest")).drop("nearest", "error").repartition(*OWNER)


def learn_codes(vectors: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors(id, vector)`` and the codebooks, an array of (position, entry, component).

    ``vector`` is an array of whole numbers; other columns are ignored.  A
    codebook starts as the parts of the vectors with the smallest ids, in order.
    Returned rows: ``id``, ``code`` (an array of entry numbers by position) and
    ``error``, the squared distance between the vector and what its code stands for.

    Vectors count if they have an id, no null component, and the length of the
    vector with the smallest id that ``parts`` divides; others get no code.
    Without any there are no rows and the codebooks are empty.  Equal distances
    go to the lower entry.  A repeated id must hold one vector: its rows are coded
    as one.  Distances are exact while they stay under 2^53.
    """
    usable = F.col("id").isNotNull() & F.coalesce((F.size("vector") > 0) & (F.size("vector") % parts == 0) & F.forall("vector", lambda x: x.isNotNull()), F.lit(False))
    kept = vectors.where(usable).select(F.col("id").cast("long").alias("id"), F.col("vector").cast("array<long>").alias("vector"))
    first = kept.orderBy("id", "vector").limit(1).collect()
    size = len(first[0]["vector"]) if first else parts
    kept = kept.where(F.size("vector") == size)
    start = kept.orderBy("id", "vector").limit(entries).collect()
    width = size // parts
    books = np.array([r["vector"] for r in start], np.int64).reshape(-1, parts, width).transpose(1, 0, 2)

    salts = 1 + kept.count() // OWNER_MEMBERS
    cut = [F.struct(F.lit(p).alias("position"), *[F.col("vector")[p * width + i].alias(f"x{i}") for i in range(width)]) for p in range(parts)]
    rows = kept.select("id", F.pmod(F.xxhash64("id"), F.lit(salts)).cast("int").alias("salt"), F.inline(F.array(*cut)))
    if not start:
        empty = rows.groupBy("id").agg(F.array(F.lit(0)).alias("code"), F.count("*").alias("error"))
        return empty, books

    members = stored(_to_owners(_assigned(rows, books)))
    books = _averages(members, books)
    for _ in range(rounds - 1):
        now = _assigned(members, books)
        stay = now.where("nearest = entry").drop("nearest", "error")
        members = stored(stay.unionByName(_to_owners(now.where("nearest <> entry"))))
        books = _averages(members, books)
    coded = _assigned(members, books).groupBy("id").agg(
        F.array_sort(F.collect_list(F.struct("position", "nearest"))).alias("entries"), F.sum("error").alias("error")
    )
    return coded.select("id", F.col("entries.nearest").alias("code"), "error"), books
