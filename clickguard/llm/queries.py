"""Corpus jobs over a folder of tables: each takes (spark, root) and returns a DataFrame."""

from __future__ import annotations

import hashlib
import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontaminate, line_dedup, packing, perplexity, simhash, surrogates, top_scores, toxicity, vector_codes, warc
from clickguard.llm.stored import stored
from clickguard.llm.vectors import in_steps, is_complete
from clickguard.session import prepare_session
from clickguard.sources.tables import read_table


def benchmark_overlap(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document is made of benchmark passages, and of which items."""
    prepare_session(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    marked = decontaminate.mark_overlap(docs, read_table(spark, root, "benchmark"))
    return marked.select(
        "doc_id",
        "overlap.n_words",
        "overlap.n_hit",
        F.size("overlap.items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("overlap.items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated().alias("contaminated"),
    )


def held_out() -> Column:
    """A fixed quarter of the documents that no toxicity model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def toxicity_model(spark: SparkSession, root: str, docs: DataFrame) -> toxicity.ToxicityModel:
    """The toxicity model fitted on the labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~held_out())
    return toxicity.train(docs, labels)


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """The toxicity score of every document, and whether its label was held out."""
    prepare_session(spark)
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    scored = toxicity.score(docs, toxicity_model(spark, root, docs))
    predicted = (F.col("toxicity") >= toxicity.THRESHOLD).cast("int")
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), predicted.alias("predicted"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's fingerprint and the smallest id among its near-duplicates."""
    prepare_session(spark)
    found = simhash.near_duplicates(read_table(spark, root, "documents"))
    return found.select(
        F.col("id").alias("doc_id"),
        simhash.hexadecimal(F.col("fingerprint")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every document lies in training sequences of 1,024 tokens."""
    prepare_session(spark)
    pieces = packing.pack(read_table(spark, root, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.select(
        F.col("id").alias("doc_id"), "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Archive all pages, read the archives back and list each page's record and payload digest."""
    prepare_session(spark)
    folder = warc.new_archive_folder(spark)
    warc.write_archives(read_table(spark, root, "pages"), folder)
    records = warc.read_payloads(warc.reassemble(warc.read_records(spark, folder)))
    page, size = F.col("page_id").cast("bigint"), F.octet_length("payload").cast("bigint")
    found = stored(records.select("record_id", page.alias("page_id"), size.alias("bytes"), "found_digest", "type", "refers_to"))
    kept = found.where("refers_to is null").select(
        F.col("record_id").alias("kept"), F.col("page_id").alias("kept_id"), F.col("bytes").alias("kept_bytes"), F.col("found_digest").alias("kept_digest")
    )
    return found.join(kept, found["refers_to"] == kept["kept"], "left").select(
        "page_id",
        F.coalesce("bytes", "kept_bytes").alias("payload_bytes"),
        F.coalesce("found_digest", "kept_digest").alias("payload_digest"),
        F.col("type").alias("record_type"),
        F.col("kept_id").alias("refers_to"),
    )


def texts_without_repeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the later copies of passages that several lines or documents repeat."""
    prepare_session(spark)
    return line_dedup.remove_repeated_lines(read_table(spark, root, "documents").select("doc_id", "text"))


def texts_without_personal_data(spark: SparkSession, root: str) -> DataFrame:
    """All documents with surrogates for personal data.

    The key is the session setting ``spark.clickguard.surrogateKey``; without it
    a new random key serves this call alone.
    """
    prepare_session(spark)
    key = spark.conf.get("spark.clickguard.surrogateKey", None)
    key = key.encode()[:64] if key else secrets.token_bytes(32)
    return surrogates.replace_personal_data(read_table(spark, root, "documents").select("doc_id", "text"), key)


def document_perplexity(spark: SparkSession, root: str) -> DataFrame:
    """Perplexity of every document under a model of the text that labels call good, and whether to keep it."""
    prepare_session(spark)
    good = read_table(spark, root, "labels").where("quality = 1")
    return perplexity.text_perplexity(read_table(spark, root, "documents"), good).withColumnRenamed("id", "doc_id")


def embeddings_in_steps(spark: SparkSession, root: str, steps: int) -> DataFrame:
    """(id, vector, label) of all complete embeddings, in whole steps of ``1 / steps``."""
    rows = read_table(spark, root, "embeddings").where(is_complete(F.col("embedding")))
    return rows.select(F.col("vec_id").alias("id"), in_steps(F.col("embedding"), steps).alias("vector"), "label")


def highest_scores(spark: SparkSession, root: str, k: int = 20, one_in: int = 20) -> DataFrame:
    """The ``k`` most similar embeddings of every ``one_in``-th one, among all others, to judge an index by."""
    prepare_session(spark)
    vectors = embeddings_in_steps(spark, root, 64)
    found = top_scores.top_scores(vectors, vectors.where(F.col("id") % one_in == 0), k)
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), "score")


def embedding_codes(spark: SparkSession, root: str) -> DataFrame:
    """A 16-byte code for every embedding, what it loses, and what all of the same label lose."""
    prepare_session(spark)
    vectors = embeddings_in_steps(spark, root, 256)
    codes, books = vector_codes.learn_codes(vectors)
    digits = F.transform("code", lambda entry: F.lpad(F.lower(F.hex(entry)), 2, "0"))
    rows = stored(codes.join(vectors.select("id", "label"), "id").select("id", "label", F.array_join(digits, "").alias("code"), "error"))
    labels = rows.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    books_hash = hashlib.sha256(",".join(str(x) for x in books.reshape(-1).tolist()).encode()).hexdigest()
    return rows.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        F.col("id").alias("vec_id"), "code", "error", "label_error", F.lit(books_hash).alias("codebooks_sha256")
    )
