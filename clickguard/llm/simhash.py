"""SimHash near-duplicates found through deletion-variant signatures.

Two fingerprints at most ``distance`` bits apart are found by cutting the 64
bits into few segments, so that in some segment (or set of segments) they differ
by at most one bit.  Each fingerprint is indexed under that part of its bits with
each single bit left out in turn; fingerprints that meet under a key are compared
in full.  Equal fingerprints are indexed once, however many documents share them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.components import connected_components
from clickguard.llm.stored import stored

SHINGLE_WORDS = 4
DISTANCE = 4
SEED = 42
SMALL_GROUP = 8
_BLOCK = 1 << 15


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a text's word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    spans = list(zip([0, *ends], ends[shingle_words - 1 :])) or [(0, len(joined) + 1)]
    votes = np.zeros(64, np.int64)
    digest = xxhash.xxh64_intdigest
    for k in range(0, len(spans), _BLOCK):
        codes = np.array([digest(joined[a : b - 1], SEED) for a, b in spans[k : k + _BLOCK]], "<u8")
        votes += np.unpackbits(codes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(spans), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, fingerprint) of every document; a null text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes = [fingerprint(x.as_py(), shingle_words) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(codes, pa.int64())], ["id", "fingerprint"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(compute, rows.select("id", F.lit(0).cast("bigint").alias("fingerprint")).schema)


def signature_masks(distance: int, fingerprints: int) -> list[int]:
    """Bits to keep for each deletion variant, as signed 64-bit masks.

    With more segments than ``distance``, the sets of ``segments - distance + 1``
    segments hold one with at most one differing bit; with fewer, a single
    segment does if there are more than ``distance / 2``.  More segments keep more
    bits in a key; the fewest are taken that leave unrelated fingerprints apart.
    """
    for segments in range(distance // 2 + 1, 2 * distance + 2):
        taken = max(1, segments - distance + 1)
        if 64 * taken // segments - 1 >= np.log2(max(fingerprints, 1)) or segments == 2 * distance + 1:
            edges = [64 * k // segments for k in range(segments + 1)]
            parts = [range(a, b) for a, b in zip(edges, edges[1:])]
            kept = [[bit for part in some for bit in part] for some in combinations(parts, taken)]
            masks = [sum(1 << b for b in bits if b != out) for bits in kept for out in bits]
            return [m - (1 << 64) if m >> 63 else m for m in masks]
    return []


def spanning_links(codes: np.ndarray, distance: int) -> Iterator[tuple[np.uint64, np.ndarray]]:
    """(fingerprint, those connected to it) for the groups that links within ``codes`` form.

    Each fingerprint is compared only with those not yet connected, so a dense
    group takes few comparisons, and gives one link per member instead of all pairs.
    """
    apart = codes
    while len(apart) > 1:
        root, apart = apart[0], apart[1:]
        waiting = [root]
        while waiting and len(apart):
            near = np.bitwise_count(apart ^ waiting.pop()) <= distance
            if near.any():
                yield root, apart[near]
                waiting.extend(apart[near])
                apart = apart[~near]


def _links(distance: int):
    def compare(key: np.ndarray, code: np.ndarray) -> tuple[list, list]:
        """Links among the fingerprints under each key; rows are sorted by key."""
        left, right = [], []
        starts = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
        sizes = np.diff(starts, append=len(key))
        few = np.repeat(sizes <= SMALL_GROUP, sizes)
        for step in range(1, min(SMALL_GROUP, len(key))):
            near = few[step:] & (key[step:] == key[:-step])
            near &= np.bitwise_count(code[step:] ^ code[:-step]) <= distance
            left.append(code[:-step][near])
            right.append(code[step:][near])
        for k in np.flatnonzero(sizes > SMALL_GROUP):
            for root, others in spanning_links(code[starts[k] : starts[k] + sizes[k]], distance):
                left.append(np.full(len(others), root))
                right.append(others)
        return left, right

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, codes = [], []
        for batch in batches:
            key, code = batch.column(0).to_numpy(), batch.column(1).to_numpy().view(np.uint64)  # unsigned, to count bits
            last = int(np.searchsorted(key, key[-1]))  # its group may go on in the next batch
            if last or (keys and keys[-1][-1] != key[0]):
                yield _batch(*compare(np.concatenate([*keys, key[:last]]), np.concatenate([*codes, code[:last]])))
                keys, codes = [], []
            keys.append(key[last:])
            codes.append(code[last:])
        if keys:
            yield _batch(*compare(np.concatenate(keys), np.concatenate(codes)))

    return find


def _batch(left: list[np.ndarray], right: list[np.ndarray]) -> pa.RecordBatch:
    columns = [pa.array(np.concatenate(x).view(np.int64) if x else [], pa.int64()) for x in (left, right)]
    return pa.RecordBatch.from_arrays(columns, ["a", "b"])


def fingerprint_links(codes: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values at most ``distance`` bits apart."""
    masks = signature_masks(distance, codes.count())
    variants = F.transform(F.array(*[F.lit(m) for m in masks]), lambda m, k: F.xxhash64(k, F.col("fingerprint").bitwiseAND(m)))
    index = codes.select(F.explode(variants).alias("key"), "fingerprint")
    return index.repartition("key").sortWithinPartitions("key").mapInArrow(_links(distance), "a bigint, b bigint").distinct()


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, distance: int = DISTANCE
) -> DataFrame:
    """(id, fingerprint, component): documents connected by fingerprints at most ``distance`` bits apart.

    A component is named by its smallest id.  Documents without words have the
    fingerprint 0 and are linked like all others.  Rows with the same id each
    appear; a null id never names a component unless all its ids are null.
    """
    marks = stored(fingerprints(docs, id_col, text_col, shingle_words))
    classes = stored(marks.groupBy("fingerprint").agg(F.min("id").alias("first")))
    groups = connected_components(fingerprint_links(classes.select("fingerprint"), distance))
    linked = classes.join(groups, classes["fingerprint"] == groups["node"])
    named = linked.groupBy(F.col("component").alias("group")).agg(F.min("first").alias("name"))
    renamed = linked.join(named, linked["component"] == named["group"]).select(F.col("node"), "name")
    classes = classes.join(renamed, classes["fingerprint"] == renamed["node"], "left").select(
        F.col("fingerprint").alias("code"), F.when(F.col("node").isNull(), F.col("first")).otherwise(F.col("name")).alias("component")
    )
    return marks.join(classes, marks["fingerprint"] == classes["code"]).select("id", "fingerprint", "component")


def hexadecimal(code: Column) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(code), 16, "0"))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """Keep, unchanged, the document with the smallest id of every group of near-duplicates.

    Rows are told apart by a key of their own, so different texts stay though they
    share an id or have none.  A row without an id stays only if its whole group has none.
    """
    rows = stored(docs.select(F.struct("*").alias("doc"), F.monotonically_increasing_id().alias("key")))
    own = F.col("doc")[id_col]
    rank = F.struct(own.isNull().alias("unnamed"), own.alias("id"), "key")
    found = near_duplicates(rows.select(rank.alias("rank"), F.col("doc")[text_col].alias("text")), "rank", "text", **options)
    first = found.where(F.col("id") == F.col("component")).select("id.key")
    return rows.join(first, "key", "left_semi").select("doc.*")
