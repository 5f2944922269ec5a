"""Corpus operators against plain Python versions of the same rules, on random texts made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from clickguard.llm import decontaminate, line_dedup, simhash, warc

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def random_lines(rng: random.Random, lines: int) -> str:
    """Few different lines, so that runs of them repeat; some are blank."""
    return "\n".join(rng.choice(["", "  ", "a b c", "d e", "f", "g h i j", " a b c"]) for _ in range(lines))


def repeated_lines(texts: dict[int, str], min_words: int) -> dict[int, set[int]]:
    """Line numbers that lie in a run of enough words with an earlier copy."""
    full = {k: [(n, x.strip()) for n, x in enumerate(t.split("\n")) if x.strip()] for k, t in texts.items()}
    seen, gone = set(), {k: set() for k in texts}
    for k in sorted(texts):
        for i in range(len(full[k])):
            for j in range(i + 1, len(full[k]) + 1):
                run = tuple(x for _, x in full[k][i:j])
                if sum(len(x.split()) for x in run) >= min_words:
                    if run in seen:
                        gone[k] |= set(range(full[k][i][0], full[k][j - 1][0] + 1))
                    seen.add(run)
    return gone


@pytest.mark.parametrize("min_words", [3, 12])
def test_line_dedup_equals_a_search_of_all_runs(spark, min_words):
    rng = random.Random(min_words)
    texts = {k: random_lines(rng, rng.randrange(0, 18)) for k in range(12)}
    gone = repeated_lines(texts, min_words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    for row in line_dedup.remove_repeated_lines(docs, min_words=min_words).collect():
        left = [x for n, x in enumerate(texts[row.doc_id].split("\n")) if n not in gone[row.doc_id] and x.strip()]
        assert [x for x in row.text.split("\n") if x.strip()] == left


def test_overlap_equals_a_search_of_all_windows(spark):
    rng = random.Random(5)
    alphabet = ["a", "B", "é", "c9", "ÀB", "名", "a-b"]
    texts = {k: " ".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 60))) for k in range(40)}
    items = {k: " ".join(rng.choice(alphabet) for _ in range(rng.randrange(0, 6))) for k in range(12)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(items.items()), "item_id long, text string")
    for row in decontaminate.mark_overlap(docs, benchmark, n=3).collect():
        words, hit, found = WORD.findall(lowered(texts[row.doc_id])), set(), set()
        for item, text in items.items():
            own = WORD.findall(lowered(text))
            for k in range(max(1, len(own) - 2) if own else 0):
                window = own[k : k + 3]
                for at in range(len(words) - len(window) + 1):
                    if words[at : at + len(window)] == window:
                        hit |= set(range(at, at + len(window)))
                        found.add(str(item))
        assert (row.overlap.n_words, row.overlap.n_hit, row.overlap["items"]) == (len(words), len(hit), sorted(found))


@pytest.mark.parametrize("text", [None, "", " \n", "One", "a b c", "A b c d\x0be É f\x1cg", "x y " * 40])
def test_fingerprint_equals_a_count_of_all_bits(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered(text or ""))
    shingles = [" ".join(words[k : k + 4]) for k in range(max(1, len(words) - 3))] if words else []
    codes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(c >> bit & 1 for c in codes) > len(codes))
    assert simhash.fingerprint(text) & (2**64 - 1) == expected


def test_repeated_long_page_is_stored_once(spark, out_dir):
    """Every row has a record of its own; of two with equal payloads one revisits the other."""
    long = "0123456789" * 20_000
    pages = spark.createDataFrame([(1, "u", long), (1, "u", long), (None, "u", "x")], "page_id long, url string, html string")
    warc.write_archives(pages, f"{out_dir}/archives")
    rows = warc.read_payloads(warc.reassemble(warc.read_records(spark, f"{out_dir}/archives"))).collect()
    assert sorted(r.type for r in rows) == ["response", "response", "revisit"]
    stored = [r for r in rows if r.type == "response"]
    assert all(r.intact for r in stored) and sorted(bytes(r.payload).decode() for r in stored) == [long, "x"]
    (copy,) = (r for r in rows if r.type == "revisit")
    assert copy.refers_to in {r.record_id for r in stored if len(r.payload) == len(long)}
