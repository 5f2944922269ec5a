"""Corpus operators on tables without rows, with only nulls, and with columns named like their own results."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickguard.llm import chat, decontaminate, line_dedup, packing, perplexity, simhash, surrogates, toxicity, warc

CLASHES = ("overlap", "toxicity", "lines_removed", "entities", "id", "seq", "line", "component", "fingerprint", "bits", "_doc", "range")


@pytest.fixture(params=[0, 3], ids=["no rows", "only nulls"])
def docs(spark, request):
    rows = spark.createDataFrame([(None, None, None)] * 3, "doc_id long, lang string, text string").limit(request.param)
    return rows.withColumns({name: F.lit(7) for name in CLASHES})


def test_every_operator_takes_them(spark, docs, out_dir):
    n = docs.count()
    items = docs.select(F.col("doc_id").alias("item_id"), "text")
    labels = docs.select("doc_id", F.lit(1).alias("toxic"))
    model = toxicity.train(docs, labels)
    assert decontaminate.mark_overlap(docs, items).count() == n
    assert decontaminate.remove_passages(docs, items).count() == n
    assert toxicity.score(docs, model).count() == n
    assert line_dedup.remove_repeated_lines(docs).count() == n
    assert simhash.near_duplicates(docs).count() == n
    assert simhash.keep_one_of_each(docs).count() == min(n, 1)
    assert surrogates.replace_personal_data(docs, b"made up for the test").count() == n
    assert perplexity.text_perplexity(docs, labels).where("keep").count() == n
    assert packing.pack(docs, os.environ["TOKENIZER_DIR"]).count() == n
    turns = docs.select(F.col("doc_id").alias("conv_id"), F.col("doc_id").alias("turn"), F.col("lang").alias("role"), "text")
    assert chat.format_chats(turns).count() == min(n, 1)
    pages = docs.select(F.col("doc_id").alias("page_id"), F.col("lang").alias("url"), F.col("text").alias("html"))
    warc.write_archives(pages, f"{out_dir}/archives")
    assert warc.read_payloads(warc.reassemble(warc.read_records(spark, f"{out_dir}/archives"))).count() == n


def test_pipeline_takes_them(spark, docs, out_dir):
    docs.write.parquet(f"{out_dir}/documents.parquet")
    docs.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{out_dir}/benchmark.parquet")
    docs.select("doc_id", F.lit(0).alias("toxic")).write.parquet(f"{out_dir}/labels.parquet")
    assert corpus_pipeline.run(spark, out_dir).count() == min(docs.count(), 1)
