"""Benchmark decontamination: find test passages in training text and remove them.

The normalised word windows of the test items form a hash set that is broadcast
to the tasks.  Each task hashes the word windows of its documents, looks them up
and compares the words of every hit, so a hash collision cannot mark a document.
A test set with more than ``block_windows`` windows is broadcast in blocks of
that size, one pass after the other, so a broadcast never grows beyond it.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import Words, find_words, small_batches, text_bytes, window_hashes

WINDOW_WORDS = 13
ONE_WORD_IN = 20
BLOCK_WINDOWS = 1_000_000
FILTER_BITS = 22

OVERLAP_TYPE = (
    "struct<n_words: bigint, n_hit: bigint, items: array<string>, "
    "spans: array<struct<first_word: bigint, last_word: bigint, start: bigint, stop: bigint>>>"
)
_SPAN = pa.struct([(k, pa.int64()) for k in ("first_word", "last_word", "start", "stop")])
_OVERLAP = pa.struct(
    [("n_words", pa.int64()), ("n_hit", pa.int64()), ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))]
)

Windows = dict[int, dict[bytes, set[str]]]


def item_windows(words: Words, n: int) -> Iterator[bytes]:
    """The windows of a single text: every run of ``n`` words, or all its words if it has fewer."""
    count = len(words.hash)
    for k in range(max(1, count - n + 1) if count else 0):
        yield words.text(k, min(k + n, count))


def window_blocks(benchmark: DataFrame, id_col: str, text_col: str, n: int, size: int) -> Iterator[Windows]:
    """Windows of all test items by their length in words, in blocks of at most ``size`` windows."""
    block, filled = defaultdict(dict), 0
    items = benchmark.select(F.col(id_col).cast("string"), F.col(text_col)).where(F.col(text_col).isNotNull())
    for item, text in items.toLocalIterator():
        for window in item_windows(find_words(pa.array([text])), n):
            block[window.count(b" ") + 1].setdefault(window, set()).update([item] if item is not None else [])
            filled += 1
            if filled >= size:
                yield dict(block)
                block, filled = defaultdict(dict), 0
    if filled:
        yield dict(block)


class WindowIndex:
    """Looks up word windows: a bit table first, then the exact words."""

    def __init__(self, windows: Windows):
        self.windows = windows
        self.filters = {}
        for n, texts in windows.items():
            column = pa.array([w.decode() for w in texts])
            table = np.zeros(1 << FILTER_BITS, bool)
            table[self.slot(window_hashes(find_words(column).hash, n)[::n])] = True
            self.filters[n] = table

    @staticmethod
    def slot(codes: np.ndarray) -> np.ndarray:
        return codes >> np.uint64(64 - FILTER_BITS)

    def hits(self, words: Words) -> Iterator[tuple[int, int, int, set[str]]]:
        """(row, first word, last word exclusive, items) of every window found in a row."""
        for n, texts in self.windows.items():
            codes = window_hashes(words.hash, n)
            found = np.flatnonzero(self.filters[n][self.slot(codes)])
            found = found[words.row[found] == words.row[found + n - 1]]
            for k in found.tolist():
                items = texts.get(words.text(k, k + n))
                if items is not None:
                    yield int(words.row[k]), k, k + n, items


def _merged(spans: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """Unite word spans that overlap or touch."""
    out: list[tuple[int, int, int, int]] = []
    for span in sorted(spans):
        if out and span[0] <= out[-1][1]:
            a = out[-1]
            out[-1] = (a[0], max(a[1], span[1]), a[2], max(a[3], span[3]))
        else:
            out.append(span)
    return out


def mark_overlap(
    docs: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    n: int = WINDOW_WORDS,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """Add the column ``overlap``: which words of a document occur in test windows.

    ``spans`` are the united hit passages, as word numbers and as byte offsets
    of the UTF-8 text; ``items`` the ids of the test items found, sorted as
    strings.  A null text has no words.  A test item without words matches
    nothing, one without an id marks words but is not listed, and repeated items
    count once.  Repeated documents are each marked.  An ``overlap`` column that
    ``docs`` already has is replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("overlap")
    empty = F.lit(None).cast(OVERLAP_TYPE)
    marked, blocks = docs.withColumn("overlap", empty), 0
    for block in window_blocks(benchmark, item_col, item_text_col, n, block_windows):
        marked = marked.mapInArrow(_marker(text_col, spark.sparkContext.broadcast(block)), marked.schema)
        blocks += 1
    if not blocks:
        marked = marked.mapInArrow(_marker(text_col, spark.sparkContext.broadcast({})), marked.schema)
    return marked


def _marker(text_col: str, shared):
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index = WindowIndex(shared.value)
        for batch in small_batches(batches, text_col):
            words = find_words(batch.column(text_col))
            _, offsets = np.unique(words.row, return_index=True)
            first = dict(zip(words.row[offsets].tolist(), offsets.tolist()))
            counts = np.bincount(words.row, minlength=batch.num_rows).tolist()
            base = text_bytes(batch.column(text_col))[1]
            spans, items = defaultdict(list), defaultdict(set)
            for row, a, b, found in index.hits(words):
                edge = int(base[row])
                spans[row].append((a - first[row], b - first[row], int(words.start[a]) - edge, int(words.end[b - 1]) - edge))
                items[row] |= found
            earlier = batch.column("overlap").to_pylist() if batch.column("overlap").null_count < batch.num_rows else None
            rows = []
            for row, n_words in enumerate(counts):
                if earlier and earlier[row]:
                    spans[row] += [tuple(s.values()) for s in earlier[row]["spans"]]
                    items[row] |= set(earlier[row]["items"])
                united = _merged(spans[row]) if row in spans else []
                rows.append(
                    {
                        "n_words": n_words,
                        "n_hit": sum(b - a for a, b, _, _ in united),
                        "items": sorted(items[row]) if row in items else [],
                        "spans": [dict(zip(("first_word", "last_word", "start", "stop"), s)) for s in united],
                    }
                )
            columns = [c for c, name in zip(batch.columns, batch.schema.names) if name != "overlap"]
            names = [name for name in batch.schema.names if name != "overlap"]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(rows, _OVERLAP)], [*names, "overlap"])

    return mark


def is_contaminated(one_word_in: int = ONE_WORD_IN) -> Column:
    """Whether at least one word in ``one_word_in`` of a marked document is hit."""
    return (F.col("overlap.n_hit") > 0) & (one_word_in * F.col("overlap.n_hit") >= F.col("overlap.n_words"))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, one_word_in: int = ONE_WORD_IN, **options) -> DataFrame:
    """Drop the documents with at least one hit word in ``one_word_in``; keep all others unchanged."""
    return mark_overlap(docs, benchmark, **options).where(~is_contaminated(one_word_in)).drop("overlap")


def remove_passages(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", **options) -> DataFrame:
    """Cut every test passage out of the documents and keep the text around it; a null text stays null."""
    marked = mark_overlap(docs, benchmark, text_col=text_col, **options)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(text_col).to_pylist()
            for row, overlap in enumerate(batch.column("overlap").to_pylist()):
                if overlap["spans"]:
                    raw = texts[row].encode()
                    edges = [0, *(x for s in overlap["spans"] for x in (s["start"], s["stop"])), len(raw)]
                    texts[row] = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])).decode()
            at = batch.schema.get_field_index(text_col)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return marked.mapInArrow(cut, marked.schema).drop("overlap")
