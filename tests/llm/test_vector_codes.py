"""Learned vector codes against plain Python rounds of assigning and averaging."""

from __future__ import annotations

import random

import pytest

from clickguard.llm import vector_codes


def expected(vectors: dict[int, list[int]], parts: int, entries: int, rounds: int):
    width = len(vectors[min(vectors)]) // parts
    cut = {i: [v[p * width : (p + 1) * width] for p in range(parts)] for i, v in vectors.items()}
    books = [[cut[i][p] for i in sorted(cut)[:entries]] for p in range(parts)]

    def nearest(part, book):
        return min((sum((x - y) ** 2 for x, y in zip(part, entry)), number) for number, entry in enumerate(book))

    for _ in range(rounds):
        codes = {i: [nearest(part, book)[1] for part, book in zip(v, books)] for i, v in cut.items()}
        for p, book in enumerate(books):
            for entry in range(len(book)):
                members = [cut[i][p] for i in cut if codes[i][p] == entry]
                if members:
                    book[entry] = [sum(column) // len(members) for column in zip(*members)]
    final = {i: [nearest(part, book) for part, book in zip(v, books)] for i, v in cut.items()}
    return {(i, tuple(n for _, n in v), sum(d for d, _ in v)) for i, v in final.items()}, books


@pytest.mark.parametrize("rounds", [1, 2, 4])
def test_codes_equal_plain_rounds(spark, monkeypatch, rounds):
    monkeypatch.setattr(vector_codes, "OWNER_MEMBERS", 40)
    rng = random.Random(rounds)
    vectors = {i: [rng.randint(-9, 9) for _ in range(6)] for i in range(120)}
    vectors |= {i: [1, 1, 1, 1, 1, 1] for i in range(120, 180)}
    rows = spark.createDataFrame(list(vectors.items()), "id long, vector array<long>").repartition(4)
    codes, books = vector_codes.learn_codes(rows, parts=3, entries=5, rounds=rounds)
    want, want_books = expected(vectors, 3, 5, rounds)
    assert {(r["id"], tuple(r["code"]), r["error"]) for r in codes.collect()} == want
    assert books.tolist() == want_books


def test_odd_rows_get_no_code(spark):
    rows = [(None, [1, 2]), (1, None), (2, []), (3, [None, 1]), (4, [5]), (5, [2, 7]), (6, [2, 7, 1, 1]), (7, [0, 7])]
    vectors = spark.createDataFrame([(*r, "x") for r in rows], "id long, vector array<long>, entry string")
    codes, _ = vector_codes.learn_codes(vectors, parts=2)
    assert sorted((r["id"], r["code"], r["error"]) for r in codes.collect()) == [(5, [0, 0], 0), (7, [1, 0], 0)]
    codes, books = vector_codes.learn_codes(vectors.limit(0))
    assert codes.count() == 0 and books.size == 0
