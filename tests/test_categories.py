"""Counts of free-text ad categories after the fuzzy mapping."""

from __future__ import annotations

from clickguard.functions.fuzzy import category_distribution


def test_typos_count_with_their_category(spark):
    spellings = ["retail", " RETAIL ", "retal", "tehc", "Tech", "trail", "technology", "moblie", "Gaming", "", " ", None]
    found = category_distribution(spark.createDataFrame([(s,) for s in spellings], "category string"))
    counts = {r.category: r.ads for r in found.collect()}
    assert counts == {"retail": 3, "tech": 2, "travel": 1, "technology": 1, "mobile": 1, "gaming": 1, None: 3}
    assert category_distribution(spark.createDataFrame([], "category string")).count() == 0
