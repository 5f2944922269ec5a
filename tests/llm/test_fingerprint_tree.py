"""The tree of a fingerprint can be worked out again from its own nodes, and small edits change little of it."""

from __future__ import annotations

import hashlib
import random

import pytest
from pyspark.sql import functions as F

from clickguard.llm import merkle

# Made up: marks stand at uneven distances, as in any real text.
CHINESE = "".join(chr(0x4E00 + k * 37 % 5000) + ("，" if k * k % 13 == 3 or k % 29 == 7 else "") for k in range(900))
ENGLISH = " ".join(random.Random(1).choices("the quick brown fox jumps over a lazy dog and runs away".split(), k=400))


def trees(spark, *texts):
    rows = spark.createDataFrame([(k, t, 1) for k, t in enumerate(texts)], "id int, text string, fingerprint int")
    return [r[0] for r in rows.orderBy("id").select(merkle.fingerprint(F.col("text"))).collect()]


def test_nodes_hash_their_children(spark):
    texts = [None, "", "\n", "one line", f"{ENGLISH}\n\n{CHINESE}.", "x" * 300_000, "a\r\nb c"]
    for tree in trees(spark, *texts):
        root, *sections = tree.split("/")
        nodes = [s.split(":") for s in sections]
        assert all(node == hashlib.md5(leaves.encode()).hexdigest()[:16] for node, leaves in nodes)
        assert root == hashlib.sha256(",".join(node for node, _ in nodes).encode()).hexdigest()
    none, empty, *others = trees(spark, *texts)
    assert none == empty and len({empty, *others}) == len(texts) - 1


@pytest.mark.parametrize("text", [ENGLISH, CHINESE], ids=["with spaces", "without spaces"])
def test_an_insertion_changes_a_few_paragraphs(spark, text):
    before, *after = trees(spark, text, "x" + text, text[:700] + "yz" + text[700:])
    rows = spark.createDataFrame([(before, a) for a in after], "a string, b string")
    assert all(r[0] > 0.7 for r in rows.select(merkle.likeness(F.col("a"), F.col("b"))).collect())
    assert len(before) < 0.6 * len(text.encode())
