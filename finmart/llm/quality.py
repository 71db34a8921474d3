"""Text quality as a logistic regression over hashed word n-grams, trained by FTRL-proximal.

Features are single words and pairs of neighbouring words, and the same for word shapes (letters,
capitals, digits and each punctuation mark as one sign, repeats dropped), so that unknown words
still tell something. Training sees a bounded sample of labelled documents; every document is
scored on its whole text as a sparse dot product.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.llm.words import hashed_words, mix, shape_text

TRAINING_DOCUMENTS = 4_000
"""Most labelled documents that training takes, chosen by the hash of their id."""
BUCKETS = 1 << 18
PASSES = 4
ALPHA, BETA, L1, L2 = 0.5, 1.0, 0.02, 0.1
"""FTRL-proximal: learning rate, its smoothing and the two penalties."""
SCALE = 30.0
"""Features are shares of a text's n-grams times this."""
_REPEATED = np.uint64(0x5851F42D4C957F2D)


def features(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Per slice of texts: all feature buckets in text order, and how many each text has."""
    shapes = hashed_words(shape_text(column), fold_case=False)
    for words, shape in zip(hashed_words(column), shapes, strict=True):
        parts, rows = [], []
        for seed, one in enumerate((words, shape)):
            own = one.hashes.copy()
            row = np.repeat(np.arange(len(one.counts)), one.counts)
            follows = np.zeros(len(own), dtype=bool)
            follows[1:] = row[1:] == row[:-1]
            again = np.zeros(len(own), dtype=bool)
            again[1:] = follows[1:] & (words.hashes[1:] == words.hashes[:-1])
            own[again] = _REPEATED
            pairs = own.copy()
            pairs[1:] += own[:-1] * np.uint64(0xC2B2AE3D27D4EB4F) * follows[1:].astype(np.uint64)
            for k, hashes in enumerate((own, mix(pairs))):
                parts.append((mix(hashes + np.uint64(2 * seed + k)) % np.uint64(BUCKETS)).astype(np.int32))
                rows.append(row)
        order = np.argsort(np.concatenate(rows), kind="stable")
        yield np.concatenate(parts)[order], 4 * words.counts


def train(examples: list[tuple[np.ndarray, np.ndarray, int]]) -> np.ndarray:
    """Weights, the last one the intercept, from (buckets, values, label) examples."""
    z, n = np.zeros(BUCKETS + 1), np.zeros(BUCKETS + 1)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        shrunk = np.sign(z[at]) * L1 - z[at]
        return np.where(np.abs(z[at]) <= L1, 0.0, shrunk / ((BETA + np.sqrt(n[at])) / ALPHA + L2))

    for _ in range(PASSES):
        for buckets, values, label in examples:
            own = weights(buckets)
            gradient = (1 / (1 + np.exp(-np.clip(own @ values, -35, 35))) - label) * values
            squares = gradient * gradient
            z[buckets] += gradient - (np.sqrt(n[buckets] + squares) - np.sqrt(n[buckets])) / ALPHA * own
            n[buckets] += squares
    return weights(slice(None))


def fit_quality(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> np.ndarray | None:
    """Train on at most `limit` labelled documents; None without any.

    `labels` holds doc_id and quality (0 or 1); other values and null ids are ignored. The sample
    is joined to the texts as a broadcast table of at most `limit` rows.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("int").alias("label"))
    known = known.where("label in (0, 1) and doc_id is not null").withColumn("place", F.xxhash64("doc_id"))
    sample = known.orderBy("place", "doc_id", "label").limit(limit)
    texts = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = texts.join(F.broadcast(sample), "doc_id").select("text", "label", "place")

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            label, place, row = batch.column(1).to_pylist(), batch.column(2).to_pylist(), 0
            for buckets, counts in features(batch.column(0)):
                for one in np.split(buckets, np.cumsum(counts)[:-1]):
                    found, times = np.unique(one, return_counts=True)
                    values = times * (SCALE / max(1, len(one)))
                    examples.append((place[row], np.append(found, BUCKETS), np.append(values, 1.0).astype(np.float32), label[row]))
                    row += 1
        examples.sort(key=lambda e: (e[0], len(e[1]), e[3]))
        weights = train([e[1:] for e in examples]) if examples else np.zeros(0)
        yield pa.RecordBatch.from_arrays([pa.array([weights.astype(np.float64).tobytes()])], ["weights"])

    models = rows.repartition(1).mapInArrow(learn, "weights binary").collect()
    weights = np.frombuffer(models[0].weights) if models else np.zeros(0)
    return weights if len(weights) else None


def score_quality(documents: DataFrame, weights: np.ndarray | None, threshold: float = 0.7) -> DataFrame:
    """Adds `score` (0 to 1, higher is better) and `predicted` (1 from `threshold` on) to every row.

    Null and empty texts have no n-grams and get the intercept's score. Without a model every
    score is 0.5. Other columns are kept, but for earlier ones named score and predicted.
    """
    kept = documents.drop("score", "predicted")
    if weights is None:
        return kept.withColumn("score", F.lit(0.5)).withColumn("predicted", (F.lit(0.5) >= threshold).cast("int"))
    shared = documents.sparkSession.sparkContext.broadcast(weights.astype(np.float32))
    at = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = shared.value
        for batch in batches:
            sums, sizes = [], []
            for buckets, counts in features(batch.column(at)):
                total = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
                ends = np.cumsum(counts)
                sums.append(total[ends] - total[ends - counts])
                sizes.append(counts)
            sums, sizes = (np.concatenate(x) if x else np.zeros(0) for x in (sums, sizes))
            scores = 1 / (1 + np.exp(-np.clip(sums * SCALE / np.maximum(sizes, 1) + weights[-1], -35, 35)))
            good = (scores >= threshold).astype(np.int32)
            columns = [c for k, c in enumerate(batch.columns) if k in wanted]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(scores), pa.array(good)], names)

    wanted = set(range(len(kept.columns)))
    names = [*kept.columns, "score", "predicted"]
    schema = kept.withColumn("score", F.lit(0.5)).withColumn("predicted", F.lit(0)).schema
    return kept.mapInArrow(score, schema)
