"""Documents that share an id, or have none, on texts made up for the test."""

from __future__ import annotations

from clickguard.llm import simhash

TEXTS = [" ".join(f"{name}{k}" for k in range(40)) for name in ("oak", "elm", "ash", "fir")]


def test_different_texts_stay_whatever_their_ids(spark):
    oak, elm, ash, fir = TEXTS
    rows = [(None, oak), (None, elm), (7, ash), (7, fir), (3, ash), (None, ash), (9, elm)]
    kept = simhash.keep_one_of_each(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.text, r.doc_id) for r in kept) == [(ash, 3), (elm, 9), (fir, 7), (oak, None)]
