"""Customer segmentation by trade terms and profitability.

Each customer is described by three features over its actual group-currency
P&L lines: gross-to-net as a share of gross sales, margin as a share of net
sales, and the order of magnitude of net sales. Customers are clustered into
segments with k-means and the assignment is refined until it is stable: every
customer's own centroid (the mean of its members) is a nearest one.

The features are one row per customer and stay distributed; each iteration is
one pass over them plus a collect of at most ``k`` centroid rows. Seeds come
from Spark ML's k-means|| so the refinement starts from a good spread.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.operators import actual_group_currency_lines
from finmart.session import shared_folder

FEATURES = ("f1", "f2", "f3")
# Relative difference of squared distances up to which a centroid counts as a nearest one.
TOLERANCE = 1e-9


def customer_features(pnl_lines: DataFrame) -> DataFrame:
    """One row per customer with positive gross and net sales: (Customer, f1, f2, f3)."""
    lines = actual_group_currency_lines(pnl_lines).where(
        F.col("customer").isNotNull() & (F.trim(F.col("customer")) != F.lit(""))
    )
    totals = lines.groupBy(F.col("customer").alias("Customer")).agg(
        F.sum("gross_sales_net").alias("G"),
        F.sum("gross_to_net").alias("T"),
        F.sum("net_sales").alias("N"),
        F.sum("margin").alias("M"),
    )
    kept = totals.where((F.col("G") > 0) & (F.col("N") > 0))
    return kept.select(
        "Customer",
        (F.coalesce(F.col("T"), F.lit(0)).cast("double") / F.col("G").cast("double")).alias("f1"),
        (F.coalesce(F.col("M"), F.lit(0)).cast("double") / F.col("N").cast("double")).alias("f2"),
        F.log10(F.col("N").cast("double")).alias("f3"),
    )


def _sq_distance(center: tuple[float, ...]) -> str:
    """Squared Euclidean distance to ``center`` as SQL text."""
    return " + ".join(f"POW({name} - CAST({float(value)!r} AS DOUBLE), 2)" for name, value in zip(FEATURES, center))


def _nearest(centers: list[tuple[float, ...]]) -> Column:
    """Index of the nearest centre (lowest index on ties), as an int column."""
    distances = [f"({_sq_distance(c)})" for c in centers]
    best = f"least({', '.join(distances)})" if len(distances) > 1 else distances[0]
    whens = " ".join(f"WHEN {d} = {best} THEN {i}" for i, d in enumerate(distances))
    return F.expr(f"CAST(CASE {whens} END AS INT)")


def _seed_centers(features: DataFrame, k: int, seed: int) -> list[tuple[float, ...]]:
    vectors = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=20, featuresCol="features").fit(vectors)
    return [tuple(float(x) for x in c) for c in model.clusterCenters()]


def segment_customers(features: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Assign every customer to one of ``k`` segments, refined to a stable assignment.

    Each round is one pass: it assigns customers to the newest centroids, takes the
    means of the new segments, and counts customers for whom their former segment's
    centroid is no longer a nearest one. The total distance falls every round, so
    the refinement ends by itself. Empty segments are re-seeded with the customers
    farthest from their own centroid, so all ``k`` segments are used when there are
    at least ``k`` distinct customers.
    """
    spark = features.sparkSession
    shared_folder(spark)
    features = features.checkpoint(eager=True)
    n_distinct = features.select(*FEATURES).distinct().limit(k).count()
    if n_distinct < k:
        raise ValueError(f"need at least {k} distinct customers to form {k} segments, found {n_distinct}")
    former = centers = _seed_centers(features, k, seed)
    first = True
    while True:
        placed = features.select("*", _nearest(former).alias("seg"), _nearest(centers).alias("next"))
        nearest = F.least(*(F.expr(_sq_distance(c)) for c in centers)) if k > 1 else F.expr(_sq_distance(centers[0]))
        moved = _sq_distance_to_assigned(centers) > nearest * (1 + TOLERANCE)
        rows = placed.groupBy("next").agg(
            *[F.avg(f).alias(f) for f in FEATURES], F.count_if(moved).alias("moved")
        ).collect()
        if not first and not sum(r["moved"] for r in rows):
            return placed.select("Customer", F.col("seg").alias("segment"), *FEATURES)
        first = False
        means = {r["next"]: tuple(float(r[f]) for f in FEATURES) for r in rows}
        empty = [i for i in range(k) if i not in means]
        if empty:
            distance = _sq_distance_to_assigned(centers, "next").alias("d")
            far = placed.select(*FEATURES, distance).orderBy(F.desc("d"), *FEATURES).limit(len(empty)).collect()
            means |= {i: tuple(float(row[f]) for f in FEATURES) for i, row in zip(empty, far)}
        former, centers = centers, [means[i] for i in range(k)]


def _sq_distance_to_assigned(centers: list[tuple[float, ...]], segment: str = "seg") -> Column:
    whens = " ".join(f"WHEN {segment} = {i} THEN {_sq_distance(c)}" for i, c in enumerate(centers))
    return F.expr(f"CASE {whens} END")


def customer_segments(pnl_lines: DataFrame, k: int = 6, seed: int = 7) -> DataFrame:
    """Customers grouped into ``k`` segments by trade-terms and profitability profile."""
    return segment_customers(customer_features(pnl_lines), k=k, seed=seed)
