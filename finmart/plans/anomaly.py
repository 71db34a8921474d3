"""Unsupervised scoring of P&L lines for review by controllers.

A line is unusual when its measures relate to each other differently from
lines of the same kind. Lines are compared within peer groups of dimensions
(company, category, currency flag and value type); inside each group the model
learns, per feature, a robust centre (median) and spread (median absolute
deviation), both with Spark's approximate percentile, which aggregates
partially on every task and so copes with a company that holds a large share
of the lines. A line's score is the root mean square of its robust z-scores.
A group's centre and spread are blended with those of the whole population by
n / (n + ``BLEND_LINES``), so that small groups lean on the population and
scores never jump as a group grows.

Features:

``margin_ratio``       margin / net sales
``gtn_ratio``          gross-to-net / gross sales
``cost_ratio``         variable costs / net sales
``size``               signed order of magnitude of net sales
``margin_size``        the same of margin
``cost_size``          the same of variable costs

Ratios are NULL when their denominator is zero or NULL; a NULL feature is
left out of the score, and the sizes still tell of a line without sales. Every
line is scored, filtered or not.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart.session import staged

PEER_GROUP = ("company_code", "category", "currency_flag", "value_type")
# Consistency constant that makes the MAD estimate a standard deviation for normal data.
MAD_SCALE = 1.4826
# Share of all lines that is flagged for review: those with the highest scores.
REVIEW_SHARE = 0.005
# Lines at which a peer group's own statistics weigh as much as the population's.
BLEND_LINES = 20
# Least spread of a feature, so that equal values in a group don't hide a line that differs.
LEAST_SPREAD = 0.01
ACCURACY = 1000


def _ratio(num: str, den: str) -> Column:
    d = F.col(den).cast("double")
    return F.when(d != 0, F.col(num).cast("double") / d)


def _magnitude(amount: str) -> Column:
    """Signed order of magnitude; asinh of large negative numbers loses all digits, so it takes the absolute value."""
    value = F.col(amount).cast("double")
    return F.signum(value) * F.asinh(F.abs(value))


def line_features(pnl_lines: DataFrame) -> DataFrame:
    """Identifying columns, peer group and the features of every line."""
    return pnl_lines.select(
        "record_id",
        "load_time",
        "calendar_month_year",
        *PEER_GROUP,
        _ratio("margin", "net_sales").alias("margin_ratio"),
        _ratio("gross_to_net", "gross_sales_net").alias("gtn_ratio"),
        _ratio("variable_costs", "net_sales").alias("cost_ratio"),
        _magnitude("net_sales").alias("size"),
        _magnitude("margin").alias("margin_size"),
        _magnitude("variable_costs").alias("cost_size"),
    )


FEATURES = ("margin_ratio", "gtn_ratio", "cost_ratio", "size", "margin_size", "cost_size")


def _median_aggs(prefix: str) -> list[Column]:
    return [F.percentile_approx(f, 0.5, ACCURACY).alias(f"{prefix}med_{f}") for f in FEATURES]


def _spread_aggs(prefix: str, centre) -> list[Column]:
    return [
        (F.percentile_approx(F.abs(F.col(f) - centre(f)), 0.5, ACCURACY) * MAD_SCALE).alias(f"{prefix}mad_{f}")
        for f in FEATURES
    ]


def population_model(features: DataFrame) -> dict[str, float | None]:
    """Median and scaled MAD of each feature over all lines: one row of two numbers per feature."""
    med = features.agg(*_median_aggs("p_")).collect()[0].asDict()
    mad = features.agg(*_spread_aggs("p_", lambda f: F.lit(med[f"p_med_{f}"]).cast("double"))).collect()[0].asDict()
    return {**med, **mad}


def _attach(lines: DataFrame, stats: DataFrame, group_cols: list[str]) -> DataFrame:
    """Left-join per-group statistics to lines, NULL group values matching NULL."""
    renamed = stats.select(*[F.col(c).alias(f"__grp_{c}") for c in group_cols],
                           *[c for c in stats.columns if c not in group_cols])
    cond = None
    for c in group_cols:
        e = F.col(c).eqNullSafe(F.col(f"__grp_{c}"))
        cond = e if cond is None else cond & e
    return lines.join(renamed, cond, "left").drop(*[f"__grp_{c}" for c in group_cols])


def group_model(features: DataFrame) -> DataFrame:
    """Features of every line with its peer group's median and scaled MAD attached.

    Group medians are one partial aggregate, spreads a second one over the lines
    with their medians. Both tables are written and read back, so that Spark
    sees how small they are and joins them without moving the lines.
    """
    group_cols = list(PEER_GROUP)
    medians = features.groupBy(*group_cols).agg(*_median_aggs("g_"), F.count(F.lit(1)).alias("g_n"))
    medians = staged(medians, "medians")
    with_med = _attach(features, medians, group_cols)
    spreads = with_med.groupBy(*group_cols).agg(*_spread_aggs("g_", lambda f: F.col(f"g_med_{f}")))
    return _attach(with_med, staged(spreads, "spreads"), group_cols)


def score_lines(
    modelled: DataFrame, population: dict[str, float | None], review_share: float = REVIEW_SHARE
) -> DataFrame:
    """Robust z-scores per feature and an overall score per line; flags the ``review_share`` highest."""
    weight = F.col("g_n") / (F.col("g_n") + BLEND_LINES)
    zs = []
    for f in FEATURES:
        p_med = F.lit(population[f"p_med_{f}"]).cast("double")
        p_mad = F.lit(population[f"p_mad_{f}"]).cast("double")
        centre = weight * F.coalesce(F.col(f"g_med_{f}"), p_med) + (1 - weight) * p_med
        spread = weight * F.coalesce(F.col(f"g_mad_{f}"), p_mad) + (1 - weight) * p_mad
        zs.append(((F.col(f) - centre) / F.greatest(spread, F.lit(LEAST_SPREAD))).alias(f"z_{f}"))
    scored = modelled.select("record_id", "load_time", "calendar_month_year", "company_code", *zs)
    sq = [F.coalesce(F.col(f"z_{f}") ** 2, F.lit(0.0)) for f in FEATURES]
    present = [F.col(f"z_{f}").isNotNull().cast("int") for f in FEATURES]
    n_present = reduce(add, present)
    score = F.when(n_present > 0, F.sqrt(reduce(add, sq) / n_present)).otherwise(F.lit(0.0))
    strongest = F.array_max(
        F.array(*[F.struct(F.coalesce(F.abs(F.col(f"z_{f}")), F.lit(-1.0)).alias("a"), F.lit(f).alias("f")) for f in FEATURES])
    )
    result = scored.select(
        F.col("record_id").cast("bigint").alias("record_id"),
        "load_time",
        "company_code",
        "calendar_month_year",
        score.alias("anomaly_score"),
        F.when(strongest["a"] >= 0, strongest["f"]).alias("top_feature"),
    )
    result = staged(result, "scores")
    limit = result.agg(F.percentile_approx("anomaly_score", 1 - review_share, 10 * ACCURACY)).first()[0]
    return result.withColumn("is_outlier", F.col("anomaly_score") > F.lit(limit).cast("double"))


def pnl_line_anomaly_model(pnl_lines: DataFrame, review_share: float = REVIEW_SHARE) -> DataFrame:
    """Score every P&L line: ``anomaly_score`` (0 = typical), its strongest feature, and a review flag.

    ``review_share`` is the share of lines that controllers can look at.
    """
    features = line_features(pnl_lines)
    return score_lines(group_model(features), population_model(features), review_share)
