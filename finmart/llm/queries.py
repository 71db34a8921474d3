"""Corpus jobs over a folder of Parquet tables; each takes (spark, folder) and returns a DataFrame.

The folder holds `documents`, `labels`, `benchmark`, `pages` and `embeddings` as `<name>.parquet`.
Tokenizer files are read from the folder named by the environment variable TOKENIZER_DIR.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import (
    bpe_codec,
    decontamination,
    language_id,
    license_scan,
    neighbours,
    page_text,
    quality,
    repetition,
    secret_scan,
    sharding,
    similar_sets,
    token_alignment,
    token_counts,
)

TOKENIZER = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of the folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER) -> str:
    """A tokenizer file in TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_count(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(table(spark, folder, "documents"), tokenizer_path())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every 20th one by inner product."""
    return neighbours.nearest_neighbours(table(spark, folder, "embeddings"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the place and the similarity."""
    return decontamination.find_benchmark_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the component of documents that share 80 % of their shingles."""
    return similar_sets.link_similar(table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place in 40 shards of near-equal bytes."""
    placed = sharding.assign_shards(table(spark, folder, "documents"))
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def page_articles(spark: SparkSession, folder: str) -> DataFrame:
    """The article text of every web page."""
    return page_text.extract_page_text(table(spark, folder, "pages"))


def held_out(doc_id: Column) -> Column:
    """A quarter of all documents, on which quality scores are measured and never trained."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document, learned from the labels that are not held out."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    weights = quality.fit_quality(documents, table(spark, folder, "labels").where(~held_out(F.col("doc_id"))))
    scored = quality.score_quality(documents, weights)
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", "predicted")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text that they decode to."""
    return bpe_codec.encode_and_decode(table(spark, folder, "documents"), tokenizer_path())


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Places of secrets in every document: counts of the known formats, and all spans."""
    found = secret_scan.find_secrets(table(spark, folder, "documents").select("doc_id", "text"))

    def count(kind: int) -> Column:
        return F.size(F.filter("secret_spans", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count(0).alias("n_assign"),
        count(1).alias("n_access"),
        count(2).alias("n_hex"),
        F.sha2(secret_scan.describe(F.col("secret_spans"), 3).cast("binary"), 256).alias("base_sha256"),
        secret_scan.describe(F.col("secret_spans")).alias("spans"),
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan_licenses(table(spark, folder, "documents"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's language, learned from four fifths of the documents that name theirs."""
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang")
    apart = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labelled = language_id.label_languages(documents.drop("lang"), language_id.fit_languages(documents.where(~apart)))
    return labelled.select(
        "doc_id",
        apart.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_spans").alias("spans"),
    )


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two tokenizers lie over each other in every document."""
    return token_alignment.align_tokens(table(spark, folder, "documents"), tokenizer_path(), tokenizer_path(PIECES))


def repetition_report(documents: DataFrame) -> DataFrame:
    """Runs of repeated words in every document: their number, the one with the most periods, and digests.

    The longest run by periods is the first one among equals; without runs its columns are null.
    """
    found = repetition.find_runs(documents.select("doc_id", "text"))
    most = F.expr("reduce(runs, runs[0], (a, b) -> IF(b.length * a.period > a.length * b.period, b, a))")
    lines = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n')), '')")
    return found.withColumn("most", F.when(F.size("runs") > 0, most)).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(lines.cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
