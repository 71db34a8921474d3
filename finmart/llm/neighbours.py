"""Approximate nearest neighbours by inner product with a permutation index.

Every vector is represented by the order in which it sees a fixed set of pivots, nearest first.
It is posted in the inverted file of its nearest pivot; large files are split into blocks. A
query reads every file, because a near vector may have another nearest pivot, ranks the vectors in
each block by footrule distance between the orders, and rescores the best share of them exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import staged

PIVOTS = 128
"""Vectors of the index's sample: the only rows it is fitted on."""
FILES = 32
"""Inverted files; a vector lies in that of the nearest of the first pivots."""
RESCORE_SHARE = 0.12
"""Share of a block's rows that is rescored exactly."""
LEAST_RESCORED = 10
"""Rows rescored in a block, at least, for each neighbour wanted; orders tell little in small blocks."""
BLOCK_ROWS = 4096
"""Vectors of one file that a task holds at a time."""


def usable_vectors(embeddings: DataFrame) -> DataFrame:
    """(vec_id, vector) without vectors that are null, zero or hold null or non-finite components."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return embeddings.select(F.col("vec_id").cast("long"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & F.coalesce(finite & F.exists(value, lambda x: x != 0), F.lit(False))
    )


def choose_pivots(vectors: DataFrame, count: int = PIVOTS) -> np.ndarray:
    """Distinct vectors of a bounded pseudo-random sample, the same for the same rows."""
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(4 * count).collect()
    distinct = dict.fromkeys(tuple(r.vector) for r in rows)
    return np.array(list(distinct)[:count], dtype=np.float64)


def _orders(values: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Place of every pivot in each vector's order, nearest first; ties go to the earlier pivot."""
    order = np.argsort(-(values @ pivots.T), axis=1, kind="stable")
    places = np.empty(order.shape, dtype=np.int8)
    np.put_along_axis(places, order, np.arange(len(pivots), dtype=np.int8)[None], axis=1)
    return places


def nearest_neighbours(embeddings: DataFrame, k: int = 20, every: int = 20) -> DataFrame:
    """The k nearest rows of each row whose vec_id is divisible by `every`.

    Returns query_id, rank (from 1), vec_id and score, the inner product in double precision;
    equal scores go to the smaller vec_id. Vectors that are null, zero or hold null or non-finite
    components take no part, nor do those of another dimension than most. A query with fewer than
    k candidates gets them all. Other columns are not read; an empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    usable = usable_vectors(embeddings)
    dimension = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if dimension is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.where(F.size("vector") == dimension.d)
    total, pivots = dimension["count"], choose_pivots(usable)
    files = max(1, min(FILES, len(pivots), total // (20 * k)))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = np.asarray(batch.column(1).flatten()).reshape(batch.num_rows, -1)
                places = _orders(values, pivots)
                file = places[:, :files].argmin(axis=1).astype(np.int32)
                columns = [batch.column(0), *(pa.array([r.tobytes() for r in m], pa.binary()) for m in (values, places))]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(file)], ["vec_id", "vector", "places", "file"])

    indexed = staged(usable.mapInArrow(index, "vec_id long, vector binary, places binary, file int"), "index")
    held = {r.file: r["count"] for r in indexed.groupBy("file").count().collect()}  # at most FILES rows
    blocks = F.create_map(*(F.lit(x) for f, n in held.items() for x in (f, -(-n // BLOCK_ROWS))))
    posted = indexed.withColumn("block", F.pmod(F.xxhash64("vec_id"), blocks[F.col("file")]).cast("int"))

    queries = (
        indexed.where(F.col("vec_id") % every == 0)
        .select("vec_id", "vector", "places", F.explode(F.array(*map(F.lit, held))).alias("file"))
        .select("*", F.explode(F.sequence(F.lit(0), blocks[F.col("file")] - 1)).alias("block"))
    )

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(asked) and len(block):
            block = block.sort_values("vec_id")
            ids = block["vec_id"].to_numpy()
            vectors = np.frombuffer(b"".join(block["vector"])).reshape(len(ids), -1)
            places = np.ascontiguousarray(np.frombuffer(b"".join(block["places"]), dtype=np.int8).reshape(len(ids), -1).T)
            keep = min(len(ids), max(LEAST_RESCORED * k + 1, int(np.ceil(RESCORE_SHARE * len(ids)))))
            for query, vector, order in zip(asked["vec_id"], asked["vector"], asked["places"], strict=True):
                apart = np.abs(places - np.frombuffer(order, dtype=np.int8)[:, None]).sum(axis=0, dtype=np.int32)
                near = np.argpartition(apart.astype(np.int64) * len(ids) + np.arange(len(ids)), keep - 1)[:keep]
                near = near[ids[near] != query]
                scores = (vectors[near] * np.frombuffer(vector)).sum(axis=1)  # row by row: equal vectors score equal
                best = np.lexsort((ids[near], -scores))[:k]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near[best]], "score": scores[best]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = queries.groupBy("file", "block").cogroup(posted.groupBy("file", "block")).applyInPandas(
        search, "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
