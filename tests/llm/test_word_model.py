"""The word-pair model of trusted text, on sentences made up for the test."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.core.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickguard.llm import perplexity
from clickguard.llm.stored import stored
from clickguard.llm.words import find_words

WORDS = "the old river runs past a quiet mill and every boat that leaves it carries flour to the town".split()


def _docs(spark):
    rng = random.Random(3)
    rows = [(k, "en", " ".join(WORDS[k % 5 :] + WORDS * 3)) for k in range(60)]
    mixed = WORDS * 4
    rng.shuffle(mixed)
    return spark.createDataFrame([*rows, (90, "en", " ".join(mixed)), (91, "en", "The " * 80), (92, "en", rows[0][2])], "doc_id long, lang string, text string")


def test_common_words_in_no_order_are_strange(spark):
    docs = _docs(spark)
    found = {r.id: r for r in perplexity.text_perplexity(docs, docs.where("doc_id < 60")).collect()}
    assert found[90].perplexity > 3 * found[1].perplexity and not found[90].keep and not found[91].keep
    assert found[92].perplexity == found[0].perplexity and found[92].keep


def test_signs_and_unspaced_scripts_are_words():
    texts = pa.array(["Hi, you!", "河水流。", "été", "ไทย a", None])
    words = find_words(texts, signs=True)
    assert [int((words.row == k).sum()) for k in range(5)] == [4, 4, 1, 4, 0]
    assert len(find_words(texts).row) == 6


def test_model_stays_on_the_executors(spark, monkeypatch):
    """Neither Python nor Spark's own joins send a part of the model through the driver."""
    def refuse(*args, **options):
        raise AssertionError("the model passes through the driver")

    def checked(df):
        assert "BroadcastExchange" not in df._jdf.queryExecution().executedPlan().toString()
        return stored(df)

    monkeypatch.setattr(DataFrame, "toArrow", refuse)
    monkeypatch.setattr(type(spark.range(0)), "toArrow", refuse)
    monkeypatch.setattr(Broadcast, "__init__", refuse)
    monkeypatch.setattr(perplexity, "stored", checked)
    docs = _docs(spark)
    perplexity.text_perplexity(docs, docs.where("doc_id < 60")).write.format("noop").mode("overwrite").save()


def test_perplexity_equals_plain_kneser_ney(spark):
    """Interpolated modified Kneser-Ney over word pairs, worked out for every text by dictionaries."""
    rng = random.Random(8)
    rows = [(k, "en", " ".join(rng.choice("a b c d e f g".split()) for _ in range(rng.randrange(0, 12)))) for k in range(80)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    trusted = docs.where("doc_id < 50")
    ids = trusted.select("doc_id", F.pmod(F.xxhash64("doc_id"), F.lit(perplexity.HELD_BACK)).alias("part")).collect()
    learned = {r.doc_id for r in ids if r.part}

    def pairs(text):
        words = ["|", *text.split(), "|"]
        return list(zip(words, words[1:])) if text else []

    def cuts(counts):
        n = [0, *(sum(c == k for c in counts.values()) for k in range(1, 5))]
        base = n[1] / max(1, n[1] + 2 * n[2])
        return [min(k, max(0.1, k - (k + 1) * base * n[k + 1] / max(1, n[k]))) for k in (1, 2, 3)]

    seen = Counter(p for k, _, text in rows if k in learned for p in pairs(text))
    after = Counter(b for _, b in seen)
    cut, cut_after = cuts(seen), cuts(after)
    total, spared = Counter(), Counter()
    for (a, _), c in seen.items():
        total[a] += c
        spared[a] += cut[min(c, 3) - 1]
    rare = sum(cut_after[min(c, 3) - 1] for c in after.values()) / sum(after.values()) / (len(after) + 1)

    def chance(a, b):
        lower = rare + (after[b] - cut_after[min(after[b], 3) - 1]) / sum(after.values()) if b in after else rare
        c = seen[a, b]
        return (c - cut[min(c, 3) - 1]) / total[a] * bool(c) + spared[a] / total[a] * lower if a in total else lower

    for r in perplexity.text_perplexity(docs, trusted).collect():
        text = rows[r.id][2]
        wanted = 2 ** (-sum(math.log2(chance(a, b)) for a, b in pairs(text)) / len(pairs(text))) if text else None
        assert r.perplexity == (pytest.approx(wanted, rel=1e-6) if text else None)
