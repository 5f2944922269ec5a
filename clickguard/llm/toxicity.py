"""Toxicity scores from a factorization machine over hashed terms.

A text's terms are its words and their first letters (stems), hashed into a
fixed number of bins.  The model adds a weight for every bin and, through a
vector per bin, one for every pair of bins, so it can learn that two terms are
toxic together though neither is alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm.words import BYTE_BASE, BYTE_BASE_INVERSE, NORMAL, Words, find_words, mix, powers, small_batches

BINS_LOG2 = 20
STEM_BYTES = (4, 5, 6)
FACTORS = 8
MAX_TRAINING_ROWS = 12_000
MIN_ROWS_PER_BIN = 4
MIN_TIE = 3.0
THRESHOLD = 0.3


def term_bins(words: Words) -> Iterator[np.ndarray]:
    """Bins of the words, then of their stems of each length; -1 where a word is no longer than the stem."""
    shift = np.uint64(64 - BINS_LOG2)
    yield (words.hash >> shift).astype(np.int64)
    length = words.end - words.start
    for size in STEM_BYTES:
        bins = np.full(len(length), -1, np.int64)
        long = np.flatnonzero(length > size)
        code = np.zeros(len(long), np.uint64)
        for k in range(size):
            code += NORMAL[words.data[words.start[long] + k]] * powers(BYTE_BASE, size)[k]
        bins[long] = (mix(code + np.uint64(size)) >> shift).astype(np.int64)
        yield bins


def text_bins(words: Words, keep: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, bin) pairs in row order; only bins marked in ``keep`` if given."""
    pairs = []
    for bins in term_bins(words):
        known = np.flatnonzero((bins >= 0) if keep is None else (bins >= 0) & keep[bins])
        pairs.append((words.row[known] << BINS_LOG2) | bins[known])
    pairs = np.concatenate(pairs)
    pairs.sort()
    pairs = pairs[np.diff(pairs, prepend=-1) != 0]
    return pairs >> BINS_LOG2, pairs & ((1 << BINS_LOG2) - 1)


@dataclass
class ToxicityModel:
    """A fitted factorization machine; ``bins`` are the sorted bins that have weights."""

    bias: float
    bins: np.ndarray
    weight: np.ndarray
    factor: np.ndarray

    def logits(self, row: np.ndarray, feature: np.ndarray, rows: int) -> np.ndarray:
        """Scores of ``rows`` texts from pairs of row and position in ``bins``."""
        total = np.bincount(row, self.weight[feature], rows).astype(float)
        for column in self.factor.T:
            value = column[feature]
            total += 0.5 * (np.bincount(row, value, rows) ** 2 - np.bincount(row, value * value, rows))
        return self.bias + total

    def scores(self, texts: pa.Array, keep: np.ndarray) -> np.ndarray:
        """Probability of toxicity for each text of a column."""
        row, bins = text_bins(find_words(texts), keep)
        logits = self.logits(row, np.searchsorted(self.bins, bins), len(texts))
        return 1 / (1 + np.exp(-np.clip(logits, -30, 30)))


def _sums(values: np.ndarray, index: np.ndarray, starts: np.ndarray, block: int = 1 << 20) -> np.ndarray:
    """Sums of ``values[index]`` between consecutive ``starts``, in blocks of bounded size."""
    out, first = np.zeros((len(starts) - 1, values.shape[1]), values.dtype), 0
    while first < len(out):
        last = max(first + 1, int(np.searchsorted(starts, starts[first] + block, "right")) - 1)
        begin, end = starts[first], starts[last]
        filled = first + np.flatnonzero(np.diff(starts[first : last + 1]))
        if len(filled):
            out[filled] = np.add.reduceat(values[index[begin:end]], starts[filled] - begin, axis=0)
        first = last
    return out


def tied_beside(row: np.ndarray, term: np.ndarray, label: np.ndarray, tied: np.ndarray) -> np.ndarray:
    """Mark the terms that tell toxic from clean texts among those with some ``tied`` term.

    ``tied`` marks terms.  Every term is compared with every tied one: it counts
    if chance alone would show such a difference less than once in all these
    comparisons (Chernoff bound).  So a word that many clean texts have is found
    although it is toxic only beside a rare one.
    """
    texts = np.split(term, np.searchsorted(row, np.arange(1, len(label))))
    of_tied = np.flatnonzero(tied[term])
    of_tied = of_tied[np.argsort(term[of_tied], kind="stable")]
    found, limit = np.zeros(len(tied), bool), np.log(max(2, np.count_nonzero(tied) * len(tied)))
    for holders in np.split(row[of_tied], np.flatnonzero(np.diff(term[of_tied])) + 1):
        is_toxic = label[holders] > 0
        if is_toxic.all() or not is_toxic.any():
            continue
        toxic, clean = (
            np.bincount(np.concatenate([texts[k] for k in part]), minlength=len(tied)) for part in (holders[is_toxic], holders[~is_toxic])
        )
        seen = np.flatnonzero(toxic + clean >= MIN_ROWS_PER_BIN)
        surprise = np.zeros(len(seen))
        for part, mean in ((toxic[seen], is_toxic.mean()), (clean[seen], 1 - is_toxic.mean())):
            share = part / (toxic + clean)[seen]
            surprise += part * np.log(np.where(part > 0, share, 1) / np.where(part > 0, mean, 1))
        found[seen[surprise >= limit]] = True
    return found


def fit(row: np.ndarray, bins: np.ndarray, label: np.ndarray, steps: int = 200, rate: float = 0.1) -> ToxicityModel:
    """Fit the machine by proximal Adagrad on the log loss; ``row`` is ascending.

    A bin counts if enough texts have it and its share of toxic texts is at
    least ``MIN_TIE`` standard deviations from the mean, among all texts or
    beside such a bin (``tied_beside``).  An L1 penalty takes away weights that
    chance alone explains, so long texts add no noise.
    """
    n, rng = len(label), np.random.default_rng(7)
    mean = float(np.clip(label.mean() if n else 0, 1e-3, 1 - 1e-3))
    share = np.bincount(bins, minlength=1 << BINS_LOG2)
    toxic = np.bincount(bins, label[row], 1 << BINS_LOG2)
    spread = np.sqrt(np.maximum(1, share) * mean * (1 - mean))
    used = np.flatnonzero(share >= MIN_ROWS_PER_BIN)

    def among(used: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        place = np.full(1 << BINS_LOG2, -1, np.int32)
        place[used] = np.arange(len(used))
        known = place[bins] >= 0
        return row[known], place[bins[known]]

    tied = np.abs(toxic - share * mean)[used] >= MIN_TIE * spread[used]
    if tied.any():
        used = used[tied | tied_beside(*among(used), label, tied)]
    else:
        used = used[:0]
    row, feature = among(used)
    by_feature = np.argsort(feature, kind="stable")
    rows_of, feature_starts = row[by_feature], np.searchsorted(feature[by_feature], np.arange(len(used) + 1))
    row_starts = np.searchsorted(row, np.arange(n + 1))

    bias, penalty = float(np.log(mean / (1 - mean))), 0.25 * spread[used].astype(np.float32)
    # Column 0 holds the weights, the others the factors.
    value = np.column_stack([np.zeros(len(used)), rng.normal(0, 0.01, (len(used), FACTORS))]).astype(np.float32)
    pace = np.array([rate] + [rate / 4] * FACTORS, np.float32)
    penalty = penalty[:, None] * np.array([1] + [0.1] * FACTORS, np.float32)
    seen, seen_bias = np.full(value.shape, 1e-8, np.float32), 1e-8
    for _ in range(steps if len(used) else 0):
        alone = value[:, :1] - 0.5 * (value[:, 1:] ** 2).sum(axis=1, keepdims=True)
        sums = _sums(np.hstack([alone, value[:, 1:]]), feature, row_starts)
        logits = bias + sums[:, 0] + 0.5 * (sums[:, 1:] ** 2).sum(axis=1)
        error = (1 / (1 + np.exp(-np.clip(logits, -30, 30))) - label).astype(np.float32)[:, None]
        slope = _sums(np.hstack([error, error * sums[:, 1:]]), rows_of, feature_starts)
        slope[:, 1:] -= value[:, 1:] * slope[:, :1]
        seen += slope**2
        step = pace / np.sqrt(seen)
        moved = value - step * slope
        value = np.sign(moved) * np.maximum(0, np.abs(moved) - step * penalty)
        seen_bias += float(error.sum()) ** 2
        bias -= rate / np.sqrt(seen_bias) * float(error.sum())
    live = np.flatnonzero(value.any(axis=1)) if len(used) else used
    return ToxicityModel(bias, used[live], value[live, 0].astype(float), value[live, 1:].astype(float))


def train(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
    max_rows: int = MAX_TRAINING_ROWS,
) -> ToxicityModel:
    """Fit a model on at most ``max_rows`` labelled documents, chosen by a hash of their id.

    Rows without an id or a label are left out; a repeated document counts each
    time.  Without any labelled row no text counts as toxic: all get a score near 0.
    """
    chosen = (
        labels.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull())
        .groupBy(F.col(id_col).alias("_id"))
        .agg(F.max(F.col(label_col).cast("int")).alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_rows)
    )
    # At most max_rows small rows.
    sample = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(chosen), "_id")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "_text"):
            row, bins = text_bins(find_words(batch.column("_text")))
            parts = np.split(bins.astype(np.int32), np.searchsorted(row, np.arange(1, batch.num_rows)))
            parts = [p.tobytes() for p in parts[: batch.num_rows]]
            yield pa.RecordBatch.from_arrays([pa.array(parts, pa.binary()), batch.column("_label")], ["bins", "label"])

    rows = sample.select("_text", "_label").mapInArrow(encode, "bins binary, label int").limit(2 * max_rows).toArrow()
    parts = [np.frombuffer(b, np.int32) for b in rows["bins"].to_pylist()]
    label = rows["label"].to_numpy().astype(float)
    if not parts:
        return fit(np.zeros(0, np.int32), np.zeros(0, np.int32), label)
    return fit(np.repeat(np.arange(len(parts), dtype=np.int32), [len(p) for p in parts]), np.concatenate(parts), label)


def _scorer(docs: DataFrame, model: ToxicityModel):
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scores(batches: Iterator[pa.RecordBatch], text_col: str) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        fitted = shared.value
        keep = np.zeros(1 << BINS_LOG2, bool)
        keep[fitted.bins] = True
        for batch in small_batches(batches, text_col):
            yield batch, fitted.scores(batch.column(text_col), keep)

    return scores


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, the probability from 0 to 1 that a text is toxic.

    A null or empty text gets the score that the model gives to no terms.  A
    ``toxicity`` column that ``docs`` already has is replaced.
    """
    docs, scores = docs.drop("toxicity"), _scorer(docs, model)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in scores(batches, text_col):
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(add, docs.withColumn("toxicity", F.lit(0.0)).schema)


def remove_toxic(docs: DataFrame, model: ToxicityModel, text_col: str = "text", threshold: float = THRESHOLD) -> DataFrame:
    """Drop the documents whose score reaches ``threshold``; keep all others unchanged."""
    scores = _scorer(docs, model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, found in scores(batches, text_col):
            yield batch.filter(pa.array(found < threshold))

    return docs.mapInArrow(keep, docs.schema)
