"""The search for the highest inner products against a look at all pairs."""

from __future__ import annotations

import random

import pytest

from clickguard.llm import top_scores


def expected(vectors, queries, k):
    def score(a, b):
        return sum(x * y for x, y in zip(a, b))

    found = set()
    for query, own in queries:
        ranked = sorted((-score(own, v), i) for i, v in vectors if i != query)[:k]
        found |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(ranked)}
    return found


@pytest.mark.parametrize("size", [3, 90, 100_000])
def test_results_equal_a_look_at_all_pairs(spark, monkeypatch, size):
    """Few different vectors give ties; small blocks and groups make the grid have many cells."""
    monkeypatch.setattr(top_scores, "GROUP_QUERIES", 7)
    monkeypatch.setattr(top_scores, "BLOCK", 16)
    rng = random.Random(size)
    vectors = [(i, [rng.randint(-size, size) for _ in range(rng.choice([3, 4]))]) for i in range(150)]
    vectors += [(i, [1, 2, 3]) for i in range(150, 200)]
    rows = spark.createDataFrame(vectors, "id long, vector array<long>").repartition(5)
    found = top_scores.top_scores(rows, rows.where("id % 9 = 0"), k=6)
    queries = [v for v in vectors if v[0] % 9 == 0]
    assert {tuple(r) for r in found.collect()} == expected(vectors, queries, 6)


def test_odd_rows_take_no_part(spark):
    rows = [(None, [1]), (1, None), (2, []), (3, [None, 1]), (4, [5]), (5, [2, 7]), (5, [2, 7])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<long>, score string")
    found = top_scores.top_scores(vectors, vectors)
    assert sorted(tuple(r) for r in found.collect()) == [(4, 1, 5, 10), (4, 2, 5, 10), (5, 1, 4, 10)]
    assert top_scores.top_scores(vectors.limit(0), vectors).count() == 0
    assert top_scores.top_scores(vectors, vectors.limit(0)).count() == 0
