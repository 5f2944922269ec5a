"""Perplexity of texts under a model of pairs of words in trusted text.

The model is interpolated modified Kneser-Ney.  Words are hashed; punctuation
marks and the characters of scripts without spaces are words too.  The bits of a
text are a sum over its words and pairs: each word adds what it costs after any
other word, and each pair that trusted text contains adds the difference to what
it costs itself.  So texts are scored by one join with a table of these gains,
which may grow with the corpus like the texts: it is always joined by a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickguard.llm.stored import stored
from clickguard.llm.words import find_words, small_batches, text_bytes

QUANTILE = 0.99
HELD_BACK = 5
# The word before and after every text.
EDGE = 0x2545F4914F6CDD1D


def text_pairs(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word, next word) for the words of all texts that are not empty.

    An edge stands before the first word and after the last.
    """
    words = find_words(column, signs=True)
    filled = np.flatnonzero(np.diff(text_bytes(column)[1]))
    row = np.concatenate([filled, words.row])
    order = np.argsort(row, kind="stable")
    row, word = row[order], np.concatenate([np.full(len(filled), EDGE, np.uint64), words.hash])[order]
    following = np.roll(word, -1)
    following[np.diff(row, append=-1) != 0] = EDGE
    return row, word, following


def pair_keys(word: np.ndarray, following: np.ndarray) -> np.ndarray:
    """One hash for each pair of words; ``pair_key`` gives the same."""
    return word ^ (following << np.uint64(1) | following >> np.uint64(63))


def pair_key(word: Column, following: Column) -> Column:
    """The hash of a pair of words."""
    return word.bitwiseXOR(F.shiftleft(following, 1).bitwiseOR(F.shiftrightunsigned(following, 63)))


def count_pairs(texts: DataFrame) -> DataFrame:
    """(word, following, count) of all pairs of words in ``texts(text)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            _, word, following = text_pairs(batch.column(0))
            _, first, counts = np.unique(pair_keys(word, following), return_index=True, return_counts=True)
            columns = word[first].view(np.int64), following[first].view(np.int64), counts
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["word", "following", "count"])

    pairs = texts.mapInArrow(count, "word bigint, following bigint, count bigint")
    return pairs.groupBy("word", "following").agg(F.sum("count").alias("count"))


def with_discounts(table: DataFrame) -> DataFrame:
    """Add ``cut``, what modified Kneser-Ney takes from counts of 1, 2 and more."""
    n = table.agg(*[F.count(F.when(F.col("count") == k, 1)) for k in range(1, 5)]).first()
    base = n[0] / max(1, n[0] + 2 * n[1])
    cuts = [min(k, max(0.1, k - (k + 1) * base * n[k] / max(1, n[k - 1]))) for k in (1, 2, 3)]
    return table.withColumn("cut", F.element_at(F.array(*[F.lit(c) for c in cuts]), F.least("count", F.lit(3)).cast("int")))


def gains(pairs: DataFrame) -> tuple[DataFrame, float, float]:
    """(key, gain), the bits to add for each word and pair of a text, then those of any word and of a text's edge.

    The latter two belong to every text, so they are numbers instead of rows.
    """
    pairs = with_discounts(pairs)
    after = with_discounts(stored(pairs.groupBy(F.col("following").alias("word")).agg(F.count("*").alias("count"))))
    known, total, spared = after.agg(F.count("*"), F.sum("count"), F.sum("cut")).first()
    rare = spared / total / (known + 1) if known else 1.0
    before = pairs.groupBy("word").agg(F.sum("count").alias("total"), F.sum("cut").alias("spared"))
    chance = (F.col("count") - F.col("cut")) / F.lit(float(total or 1)) + F.lit(rare)
    # Every word has a word or an edge on both sides, so both tables have it.
    words = stored(after.select("word", chance.alias("chance")).join(before.hint("merge"), "word"))
    gain = F.log2(F.lit(rare) * F.col("total") / (F.col("spared") * F.col("chance")))
    edge = words.where(F.col("word") == EDGE).select(gain).first()
    ends = words.select(F.col("word").alias("following"), "chance").hint("merge")
    seen = pairs.join(words.drop("chance").hint("merge"), "word").join(ends, "following")
    better = 1 + (F.col("count") - F.col("cut")) / (F.col("spared") * F.col("chance"))
    table = words.where(F.col("word") != EDGE).select(F.col("word").alias("key"), gain.alias("gain")).union(
        seen.select(pair_key(F.col("word"), F.col("following")), -F.log2(better))
    )
    return table, -float(np.log2(rare)), edge[0] if edge else 0.0


def text_keys(texts: DataFrame) -> DataFrame:
    """(text_key, key, n, size): how often each text of ``texts(text_key, text)`` has each word and pair.

    The sizes of a text's rows add up to its number of words, with one edge.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text"):
            row, word, following = text_pairs(batch.column(1))
            sizes = np.bincount(row, minlength=batch.num_rows)
            row, key = np.concatenate([row, row]), np.concatenate([word, pair_keys(word, following)])
            order = np.lexsort((key, row))
            row, key = row[order], key[order]
            first = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (key != np.roll(key, 1)))
            counts = np.diff(first, append=len(key))
            # The edge is a word of every text: its gain is added for all at once.
            own = key[first] != EDGE
            row, key, counts = row[first][own], key[first][own], counts[own]
            size = np.where(np.diff(row, prepend=-1) != 0, sizes[row], 0)
            columns = pa.array(key.view(np.int64)), pa.array(counts, pa.int32()), pa.array(size, pa.int32())
            yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row)), *columns], ["text_key", "key", "n", "size"])

    return texts.mapInArrow(find, "text_key bigint, key bigint, n int, size int")


def text_perplexity(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = QUANTILE,
) -> DataFrame:
    """(id, lang, perplexity, limit, keep) of every document.

    The model learns from the documents whose id is in ``trusted``, but for one in
    ``HELD_BACK``: these are new to it, like other documents.  ``limit`` is the
    ``quantile`` of their perplexity in the document's language, and what lies
    above it is not kept.  Perplexity is per word.  An empty or null text has none
    and is kept, as is a language without trusted text.  Repeated rows each count;
    rows without an id are never trusted.
    """
    ids = trusted.select(F.col(id_col).alias("id")).where("id is not null").distinct()
    ids = ids.withColumn("trusted", F.pmod(F.xxhash64("id"), F.lit(HELD_BACK)) != 0)
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    # The trusted ids grow with the corpus, so they are joined by a shuffle at every size.
    learned = rows.select("id", "text").join(ids.where("trusted").hint("merge"), "id", "left_semi").select("text")
    table, any_word, edge = gains(stored(count_pairs(learned)))
    model = stored(table)
    # Equal texts share a key; their bits and sizes add up alike.
    keyed = rows.withColumn("text_key", F.xxhash64("text"))
    found = text_keys(keyed.select("text_key", "text")).join(model.hint("merge"), "key", "left").groupBy("text_key")
    copies = F.count(F.when(F.col("size") > 0, 1))
    bits = F.sum("size") * F.lit(any_word) + copies * F.lit(edge) + F.coalesce(F.sum(F.col("n") * F.col("gain")), F.lit(0.0))
    found = found.agg(F.pow(F.lit(2.0), bits / F.sum("size")).alias("perplexity"))
    scored = stored(keyed.drop("text").join(found.hint("merge"), "text_key", "left").select("id", "lang", "perplexity"))
    limits = scored.join(ids.where("not trusted"), "id").groupBy(F.col("lang").alias("_lang")).agg(F.percentile_approx("perplexity", quantile, 10_000).alias("limit"))
    keep = F.coalesce(F.col("perplexity") <= F.col("limit"), F.lit(True)).alias("keep")
    return scored.join(limits, F.col("lang").eqNullSafe(F.col("_lang")), "left").select("id", "lang", "perplexity", "limit", keep)
