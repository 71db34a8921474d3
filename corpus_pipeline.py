"""Prepare a text corpus for training in five stages.

Each stage takes (spark, docs, folder), where docs has the columns of `documents` and the folder
holds the other tables, and returns what it keeps. `run` writes every stage's result under the
shared folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import bpe_codec, decontamination, quality, queries, secret_scan, similar_sets
from finmart.session import small_batches, staged


def keep_good_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = queries.table(spark, folder, "labels").where(~queries.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.where("predicted = 1").select(*docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of documents linked by similar shingles keep the one with the smallest id."""
    copies = similar_sets.link_similar(docs).where("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat a benchmark item."""
    found = decontamination.find_benchmark_passages(docs, queries.table(spark, folder, "benchmark"))
    return docs.join(found.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace secrets by a mark; every document stays, with its new length."""
    clean = secret_scan.redact(docs)
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document, with digests of the ids and of the text that they decode to."""
    return bpe_codec.encode_and_decode(docs, queries.tokenizer_path(), with_text=True).drop("decoded")


STAGES = [
    ("quality", keep_good_texts),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("secrets", redact_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's `documents`."""
    docs = queries.table(spark, folder, "documents")
    with small_batches(spark):
        for name, stage in STAGES[:-1]:
            docs = staged(stage(spark, docs, folder), name)
    return STAGES[-1][1](spark, docs, folder)
