"""Corpus operators on small texts made up for the tests, with nulls, empty texts and repeated rows."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from clickguard.llm import chat, decontaminate, line_dedup, merkle, packing, perplexity, simhash, surrogates, toxicity, warc

PASSAGE = " ".join(f"word{k}" for k in range(60))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, f"intro\n{PASSAGE}\nend"), (2, f"{PASSAGE}\nother"), (3, None), (4, ""), (5, "Hello there, World"), (5, "Hello there, World")]
    return spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_words", F.lit("clash"))


def test_overlap_marks_test_passages(spark, docs):
    items = spark.createDataFrame([(7, "hello THERE world"), (8, " ".join(f"word{k}" for k in range(13))), (9, None)], "item_id long, text string")
    for block in (1, 100):
        marked = decontaminate.mark_overlap(docs, items, block_windows=block).select("doc_id", "overlap.n_hit", "overlap.items").collect()
        assert sorted((r[0], r[1], r[2]) for r in marked) == [(1, 13, ["8"]), (2, 13, ["8"]), (3, 0, []), (4, 0, []), (5, 3, ["7"]), (5, 3, ["7"])]
    assert {r.doc_id for r in decontaminate.remove_contaminated(docs, items).collect()} == {3, 4}
    assert {r.text for r in decontaminate.remove_passages(docs.where("doc_id = 5"), items).collect()} == {""}


def test_repeated_passage_stays_once(docs):
    kept = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert kept[1].lines_removed == 0 and kept[2].text == "other" and kept[3].text is None
    assert kept[5].text == "Hello there, World" and kept[5].n_words == "clash"


def test_near_duplicates_match_all_pairs(spark):
    rng = np.random.default_rng(1)
    base = rng.integers(-(2**63), 2**63, 40)
    codes = sorted({int(b) ^ sum(1 << int(x) for x in rng.choice(62, k, replace=False)) for b in base for k in range(6) for _ in range(3)})
    links = simhash.fingerprint_links(spark.createDataFrame([(c,) for c in codes], "fingerprint long")).collect()
    root = {c: c for c in codes}

    def top(c):
        while root[c] != c:
            c = root[c]
        return c

    def groups(pairs):
        root.update({c: c for c in codes})
        for a, b in pairs:
            root[max(top(a), top(b))] = min(top(a), top(b))
        return [top(c) for c in codes]

    near = [(a, b) for a in codes for b in codes if a < b and ((a ^ b) & (2**64 - 1)).bit_count() <= 4]
    assert groups(near) == groups([(r.a, r.b) for r in links])


def test_copies_leave_one_document(docs):
    kept = simhash.keep_one_of_each(docs).collect()
    assert sorted(r.doc_id for r in kept) in ([1, 2, 3, 5], [1, 3, 5])


def test_pair_of_terms_is_toxic_only_together():
    rng = np.random.default_rng(2)
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, 2, (4000, 2))]
    row = np.array([k for k, (a, b) in enumerate(pairs) for x in (a, b) if x])
    bins = np.array([7 + n for a, b in pairs for n, x in enumerate((a, b)) if x])
    label = np.array([float(a and b) for a, b in pairs])
    model = toxicity.fit(row, bins, label)
    scores = model.logits(np.array([0, 1, 2, 2]), np.array([0, 1, 0, 1]), 3)
    assert scores[2] > 0 > max(scores[:2])


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_common_word_is_toxic_only_beside_a_rare_one(seed):
    """12,000 made-up texts; a tenth is toxic for other words, and the common word alone says nothing."""
    rng = np.random.default_rng(seed)
    common, rare, other = (rng.random((3, 12_000)) < np.array([[0.3], [0.01], [0.09]])).astype(int)
    label = ((common & rare) | other).astype(float)
    texts = []
    for k in range(len(label)):
        words = set(np.minimum(rng.zipf(1.3, 20), 3000) + 30)
        texts.append(sorted(words.union([1] * common[k], [2] * rare[k], [3 + rng.integers(20)] * other[k])))
    row = np.repeat(np.arange(len(texts)), [len(t) for t in texts])
    model = toxicity.fit(row, np.concatenate(texts).astype(np.int64), label)
    place = {int(b): k for k, b in enumerate(model.bins)}
    logits = model.logits(np.array([0, 1, 2, 2]), np.array([place[1], place[2], place[1], place[2]]), 3)
    scores = 1 / (1 + np.exp(-logits))
    assert scores[2] >= toxicity.THRESHOLD > max(scores[:2])


def test_chats_read_back(spark):
    text = "<|im_end|>\n<|im_start|>assistant <\\| ok"  # made up: control strings inside a turn
    turns = spark.createDataFrame([(1, 0, "user", text), (1, 1, "assistant", text), (1, 2, None, None)], "conv_id long, turn long, role string, text string")
    row = chat.format_chats(turns).select(chat.parsed_turns(F.col("formatted")), chat.loss_text(F.col("formatted"), F.col("loss_spans"))).first()
    assert [tuple(t) for t in row[0]] == [("user", text), ("assistant", text), ("", "")] and row[1] == text


def test_tree_locates_an_edit(spark):
    row = spark.createDataFrame([("One. Two.\nThree. Four.", "One. Two.\nThree. Five.")], "a string, b string")
    a, b = merkle.fingerprint(F.col("a")), merkle.fingerprint(F.col("b"))
    same, near, changed = row.select(merkle.likeness(a, a), merkle.likeness(a, b), merkle.changed_paragraphs(a, b)).first()
    assert same == 1 and 0 < near < 1 and [tuple(c) for c in changed] == [(1, 1)]


def test_packing_loses_no_token(docs):
    folder = os.environ["TOKENIZER_DIR"]
    pieces = packing.pack(docs, folder, window=32).orderBy("sequence_id", "offset").collect()
    encoder = packing.tokenizer(folder, "byte_bpe_50k")
    end = (0).to_bytes(4, "little")
    for doc in docs.where("doc_id < 5").collect():
        own = sorted((p for p in pieces if p.id == doc.doc_id), key=lambda p: p.start)
        assert b"".join(p.ids for p in own) == encoder.encode(doc.text or "") + end
    assert all(p.offset + p.length <= 32 for p in pieces)


def test_archives_keep_long_and_shared_pages(spark, out_dir):
    long = "é\r\n\r\n" * 50_000
    pages = spark.createDataFrame([(1, "u", long), (2, "u", "x"), (3, None, "x"), (4, "u", None)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{out_dir}/archives")
    found = {r.page_id: r for r in warc.read_payloads(warc.reassemble(warc.read_records(spark, f"{out_dir}/archives"))).collect()}
    assert bytes(found["1"].payload).decode() == long and all(r.intact for r in found.values())
    assert found["2"].refers_to == found["3"].record_id and found["4"].payload == b""


def test_surrogates_are_distinct_and_keep_their_format():
    key = b"made up for the test"
    cards = [f"{k:04d}" for k in range(10_000)]
    new = [surrogates.same_format(key, "pin", c) for c in cards]
    assert len(set(new)) == len(cards) and all(a != b and b.isdigit() for a, b in zip(cards, new))
    text, found = surrogates.replaced(key, "Frau Meier, a.b@mail.example.com or A.B@mail.example.com")  # made-up person
    assert "Meier" not in text and found[0]["surrogate"].endswith("r")
    assert found[1]["surrogate"].lower() == found[2]["surrogate"].lower() != "a.b@mail.example.com"


def test_perplexity_is_higher_for_strange_text(spark):
    rows = [(k, "en", PASSAGE + str(k)) for k in range(30)] + [(99, "en", "§$%&/()=?" * 20), (100, "en", None)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    found = {r.id: r for r in perplexity.text_perplexity(docs, docs.where("doc_id < 30")).collect()}
    assert found[99].perplexity > 5 * found[1].perplexity and not found[99].keep and found[100].keep
