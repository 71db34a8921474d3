"""The reporting table (P&L and growth stacked) and consumer reports over it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import as_measure, decode_version, sum_or_zero
from finmart.operators import (
    add_audit_columns,
    pad_growth_branch,
    pad_pnl_branch,
    pnl_reporting_filter,
    union_all_facts,
)
from finmart.plans.growth import growth_summary
from finmart.plans.pnl import pnl_summary
from finmart.schema import qcol
from finmart.sources import Sources
from finmart.sources.load import mart_schema


def mart_rows(
    sources: Sources, align_geography: bool = False, category_label: str = "code"
) -> DataFrame:
    """The 159 data columns of the reporting table, without audit columns."""
    pnl = pad_pnl_branch(pnl_summary(sources.pnl_lines), category_label=category_label)
    growth = pad_growth_branch(
        growth_summary(sources.growth_lines, sources.company_codes, sources.material_sales),
        align_geography=align_geography,
        category_label=category_label,
    )
    return union_all_facts(pnl, growth)


def finance_mart(
    sources: Sources,
    incremental: bool = False,
    ingestion_time=None,
    align_geography: bool = False,
    category_label: str = "code",
) -> DataFrame:
    """The reporting table: P&L summary and labelled growth summary stacked (161 columns).

    ``incremental`` only sets the ``BUILD_SOURCE`` tag; ``ingestion_time``
    fixes the load timestamp (default: the query's current time).
    """
    rows = mart_rows(sources, align_geography=align_geography, category_label=category_label)
    return add_audit_columns(rows, incremental=incremental, ingestion_time=ingestion_time)


def _is_pnl_row():
    return qcol("CURRENCY_FLAG").isNotNull()


def mart_division_summary(mart: DataFrame) -> DataFrame:
    """P&L net sales and growth current-period net sales side by side per division and year."""
    return mart.groupBy(qcol("DIVISION").alias("DIVISION"), qcol("YEAR").alias("YEAR")).agg(
        as_measure(sum_or_zero(qcol("NET_SALES"))).alias("pnl_net_sales"),
        as_measure(sum_or_zero(qcol("NET_SALES_CP"))).alias("growth_net_sales_cp"),
        F.count(F.lit(1)).alias("mart_rows"),
        F.count(F.when(_is_pnl_row(), F.lit(1))).alias("pnl_rows"),
    )


def load_key_audit(mart: DataFrame) -> DataFrame:
    """How the 16-column load key behaves, per branch.

    Rows with a non-null currency flag come from the P&L branch, the rest from
    growth. Counts rows, distinct keys (NULL equal to NULL), rows holding a
    NULL key column and keys carried by two or more rows. Both branches always
    appear.
    """
    key = [qcol(c) for c in S.LOAD_KEY]
    has_null = F.lit(False)
    for c in key:
        has_null = has_null | c.isNull()
    branch = F.when(_is_pnl_row(), F.lit("PNL")).otherwise(F.lit("GROWTH"))
    per_key = mart.groupBy(branch.alias("branch"), *key).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(has_null).alias("has_null"),
    )
    per_branch = per_key.groupBy("branch").agg(
        F.sum("n").alias("n_rows"),
        F.count(F.lit(1)).alias("n_keys"),
        F.sum(F.when(F.col("has_null"), F.col("n")).otherwise(F.lit(0))).alias("n_null_key_rows"),
        F.count(F.when(F.col("n") >= 2, F.lit(1))).alias("n_shared_keys"),
    )
    spark = mart.sparkSession
    branches = spark.range(1).select(F.explode(F.array(F.lit("PNL"), F.lit("GROWTH"))).alias("branch"))
    return branches.join(per_branch, on="branch", how="left").select(
        "branch",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("n_rows", "n_keys", "n_null_key_rows", "n_shared_keys")],
    )


def source_to_mart_totals(sources: Sources, mart: DataFrame) -> DataFrame:
    """Net sales of each source reconciled to the reporting table by period, currency and version.

    Source and mart totals are stacked as tagged partial sums and grouped once
    (NULL keys group together), instead of a full outer join. Lookup codes
    with several master rows show up as growth differences.
    """
    zero = F.lit(0).cast(S.MEASURE_TYPE)
    pnl_source = pnl_reporting_filter(sources.pnl_lines).select(
        F.lit("PNL").alias("branch"),
        F.col("calendar_month_year").alias("CALYEARMONTH"),
        F.col("currency").alias("CURRENCY"),
        decode_version(F.col("version")).alias("VERSION"),
        F.col("net_sales").cast(S.MEASURE_TYPE).alias("source_amount"),
        zero.alias("mart_amount"),
    )
    growth_source = sources.growth_lines.select(
        F.lit("GROWTH").alias("branch"),
        F.col("calmonth").alias("CALYEARMONTH"),
        F.col("currency").alias("CURRENCY"),
        decode_version(F.col("mb_pvcp")).alias("VERSION"),
        F.col("mbns_cp").cast(S.MEASURE_TYPE).alias("source_amount"),
        zero.alias("mart_amount"),
    )
    mart_side = mart.select(
        F.when(_is_pnl_row(), F.lit("PNL")).otherwise(F.lit("GROWTH")).alias("branch"),
        qcol("CALYEARMONTH").alias("CALYEARMONTH"),
        qcol("CURRENCY").alias("CURRENCY"),
        qcol("VERSION").alias("VERSION"),
        zero.alias("source_amount"),
        F.when(_is_pnl_row(), qcol("NET_SALES")).otherwise(qcol("NET_SALES_CP")).cast(S.MEASURE_TYPE).alias("mart_amount"),
    )
    totals = (
        pnl_source.unionByName(growth_source)
        .unionByName(mart_side)
        .groupBy("branch", "CALYEARMONTH", "CURRENCY", "VERSION")
        .agg(
            as_measure(sum_or_zero(F.col("source_amount"))).alias("source_total"),
            as_measure(sum_or_zero(F.col("mart_amount"))).alias("mart_total"),
        )
    )
    return totals.withColumn("difference", as_measure(F.col("mart_total") - F.col("source_total")))


def empty_mart(spark: SparkSession) -> DataFrame:
    """A reporting table with no rows and the published schema."""
    return spark.createDataFrame([], mart_schema())
