"""Fuzzy mapping of free-text ad categories onto a small vocabulary.

Similarity is the Ratcliff/Obershelp ratio ``2M/T`` of Python's ``difflib``
(M characters in matching blocks, T the total length of both texts).  It is
evaluated by a vectorized pandas UDF over the *distinct* category texts only,
and the result is joined back, so Python work grows with the vocabulary of the
column rather than with its rows.
"""

from __future__ import annotations

import difflib
import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from clickguard.functions.columns import strip_ws

# Ship this module's code with the UDF, so executors need not install the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The category vocabulary and the fixed corrections applied after matching.
CATEGORY_VOCABULARY = ["retail", "tech", "finance", "travel"]
CATEGORY_OVERRIDES = {"moblie": "mobile", "retal": "retail"}


def closest_word(text: str | None, vocabulary: list[str], cutoff: float) -> str | None:
    """The best vocabulary word at or above ``cutoff``, ties to the later word alphabetically."""
    if text is None:
        return None
    if text in vocabulary:
        return text
    best, best_score = None, -1.0
    for word in sorted(vocabulary):
        score = difflib.SequenceMatcher(None, word, text).ratio()
        if score >= cutoff and score >= best_score:
            best, best_score = word, score
    return best if best is not None else text


def _mapper(vocabulary: list[str], cutoff: float, overrides: dict[str, str]):
    vocab = list(vocabulary)
    fixes = dict(overrides)

    @pandas_udf("string")
    def mapped(texts: pd.Series) -> pd.Series:
        out = [closest_word(t, vocab, cutoff) if isinstance(t, str) else None for t in texts]
        return pd.Series([fixes.get(v, v) if v is not None else None for v in out], dtype=object)

    return mapped


def fuzzy_category(
    df: DataFrame,
    col: str = "category",
    vocabulary: list[str] = CATEGORY_VOCABULARY,
    cutoff: float = 0.7,
    overrides: dict[str, str] = CATEGORY_OVERRIDES,
    out_col: str = "category_fuzzy",
) -> DataFrame:
    """Add ``out_col``: the stripped, lower-cased category mapped to the vocabulary."""
    key = F.nullif(F.lower(strip_ws(col)), F.lit(""))
    keyed = df.withColumn("_cat_key", key)
    lookup = (
        keyed.select("_cat_key")
        .where(F.col("_cat_key").isNotNull())
        .distinct()
        .withColumn(out_col, _mapper(vocabulary, cutoff, overrides)(F.col("_cat_key")))
    )
    return keyed.join(lookup, "_cat_key", "left").drop("_cat_key")


def category_distribution(ads: DataFrame) -> DataFrame:
    """Ads per fuzzy-mapped category, NULL included."""
    return (
        fuzzy_category(ads)
        .groupBy(F.col("category_fuzzy").alias("category"))
        .agg(F.count("*").alias("ads"))
    )
