"""Prepare a corpus for training: drop toxic documents, repeated passages, near-duplicates and test passages, then pack.

Each stage takes (spark, docs, root) and returns the documents it keeps, with
their columns; the last returns the packed sequences.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickguard.llm import decontaminate, line_dedup, packing, simhash, toxicity
from clickguard.llm.queries import toxicity_model
from clickguard.llm.stored import stored
from clickguard.session import prepare_session
from clickguard.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return toxicity.remove_toxic(docs, toxicity_model(spark, root, docs))


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Delete later copies of repeated passages, and documents of which nothing else is left."""
    left = line_dedup.remove_repeated_lines(docs)
    emptied = (F.col("lines_removed") > 0) & ~F.col("text").rlike(r"\S")
    left = left.where(~emptied)
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("lines_removed") > 0, F.length("text")).otherwise(F.col("n_chars")).cast("bigint"))
    return left.select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_of_each(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop the documents that consist of benchmark passages to a twentieth or more."""
    return decontaminate.remove_contaminated(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"]).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written before the next begins."""
    prepare_session(spark)
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, root))
    return docs
