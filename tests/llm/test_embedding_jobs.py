"""The jobs over stored embeddings, on a small table made up for the test, with incomplete vectors."""

from __future__ import annotations

import math
import random
from collections import defaultdict
from hashlib import sha256

import pytest

from clickguard.llm import queries

ROWS = 90


@pytest.fixture
def folder(spark, out_dir):
    rng = random.Random(12)
    rows = [(i, [rng.uniform(-1, 1) for _ in range(32)], rng.choice([None, 1, 2])) for i in range(ROWS)]
    rows[20] = (20, None, 1)
    rows[40] = (40, [None, *rows[40][1][1:]], 1)
    rows[41] = (41, [math.nan, *rows[41][1][1:]], 1)
    rows[42] = (42, [math.inf, *rows[42][1][1:]], 1)
    spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").write.parquet(f"{out_dir}/embeddings.parquet")
    return out_dir


def complete(spark, folder, steps):
    rows = spark.read.parquet(f"{folder}/embeddings.parquet").collect()
    kept = [r for r in rows if r.embedding and all(x is not None and math.isfinite(x) for x in r.embedding)]
    return {r.vec_id: ([math.floor(steps * x) for x in r.embedding], r.label) for r in sorted(kept)}


def test_highest_scores(spark, folder):
    vectors = complete(spark, folder, 64)
    assert len(vectors) == ROWS - 4
    wanted = set()
    for query in (q for q in vectors if q % 20 == 0):
        scores = sorted((-sum(a * b for a, b in zip(vectors[query][0], v)), i) for i, (v, _) in vectors.items() if i != query)
        wanted |= {(query, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:20])}
    assert {tuple(r) for r in queries.highest_scores(spark, folder).collect()} == wanted


def test_embedding_codes(spark, folder):
    """The codes and codebooks that the rows state agree with each other and with the errors."""
    vectors, rows = complete(spark, folder, 256), queries.embedding_codes(spark, folder).collect()
    assert {r.vec_id for r in rows} == set(vectors) and len({r.codebooks_sha256 for r in rows}) == 1
    _, books = queries.vector_codes.learn_codes(queries.embeddings_in_steps(spark, folder, 256))
    assert rows[0].codebooks_sha256 == sha256(",".join(map(str, books.reshape(-1).tolist())).encode()).hexdigest()
    by_label = defaultdict(int)
    for r in rows:
        entries = bytes.fromhex(r.code)
        stands_for = [x for position, entry in enumerate(entries) for x in books[position][entry].tolist()]
        assert r.error == sum((a - b) ** 2 for a, b in zip(vectors[r.vec_id][0], stands_for))
        by_label[vectors[r.vec_id][1]] += r.error
    assert all(r.label_error == by_label[vectors[r.vec_id][1]] for r in rows)
