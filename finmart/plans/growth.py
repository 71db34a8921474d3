"""Growth jobs: the labelled growth summary and bridges of net sales growth."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import sql
from finmart.functions import (
    add_measures,
    as_measure,
    cluster_is,
    mask_measure,
    sum_or_zero,
)
from finmart.operators import agg_growth, join_company, join_product_descriptions


def growth_summary(growth_lines: DataFrame, company_codes: DataFrame, material_sales: DataFrame) -> DataFrame:
    """Growth effects summed over 17 raw dimensions, labelled from the masters (41 columns).

    Aggregation comes first, so the joins see one row per group rather than
    one per record. Company attributes are joined on the company code and
    the four product descriptions on their own codes; a master code with
    several rows repeats the group. The version is decoded after grouping, so
    a raw '' and a raw 'Actual' stay two rows. Sums are zero-filled last.
    """
    return label_growth_groups(agg_growth(growth_lines), company_codes, material_sales)


def label_growth_groups(groups: DataFrame, company_codes: DataFrame, material_sales: DataFrame) -> DataFrame:
    """Growth sums over the raw dimensions with the masters' texts, the decoded version and no NULL sums."""
    labelled = join_product_descriptions(join_company(groups, company_codes), material_sales)
    exprs = []
    for name in S.GROWTH_SUMMARY_COLUMNS:
        if name == "VERSION":
            exprs.append(sql.aliased(sql.decode_version(sql.quote(name)), name))
        elif name in S.GROWTH_MEASURE_NAMES:
            exprs.append(sql.aliased(sql.as_measure(sql.zero_if_null(sql.quote(name))), name))
        else:
            exprs.append(sql.quote(name))
    return labelled.sparkSession.sql("SELECT " + ",\n  ".join(exprs) + "\nFROM {labelled}", labelled=labelled)


def actual_growth_lines(growth_lines: DataFrame) -> DataFrame:
    """Growth records of actuals (version '')."""
    return growth_lines.where(F.col("mb_pvcp") == F.lit(""))


def growth_bridge(growth_lines: DataFrame) -> DataFrame:
    """Prior-period to current-period net sales through volume, price and currency effects.

    One row per company, year and currency of actual records; ``unexplained``
    is what the three effects leave of the change in net sales.
    """
    bridge = actual_growth_lines(growth_lines).groupBy(
        F.col("comp_code").alias("COMP_CODE"),
        F.col("calyear").alias("CALYEAR"),
        F.col("currency").alias("CURRENCY"),
    ).agg(
        as_measure(sum_or_zero(F.col("mbns_pp"))).alias("net_sales_pp"),
        as_measure(sum_or_zero(F.col("mbsgavol"))).alias("volume_effect"),
        as_measure(sum_or_zero(F.col("mbsgaasp"))).alias("price_effect"),
        as_measure(sum_or_zero(F.col("mbsgafx"))).alias("fx_effect"),
        as_measure(sum_or_zero(F.col("mbns_cp"))).alias("net_sales_cp"),
    )
    unexplained = F.col("net_sales_cp") - F.col("net_sales_pp") - F.col("volume_effect") - F.col("price_effect") - F.col(
        "fx_effect"
    )
    return bridge.withColumn("unexplained", as_measure(unexplained))


def fx_effect_by_currency(growth_lines: DataFrame) -> DataFrame:
    """Currency effect per reporting currency and year, absolute and relative to prior-period sales."""
    totals = actual_growth_lines(growth_lines).groupBy(
        F.col("currency").alias("CURRENCY"), F.col("calyear").alias("CALYEAR")
    ).agg(
        as_measure(sum_or_zero(F.col("mbsgafx"))).alias("fx_effect"),
        as_measure(sum_or_zero(F.col("mbns_pp"))).alias("net_sales_pp"),
    )
    pct = F.when(
        F.col("net_sales_pp") != F.lit(0),
        F.col("fx_effect").cast("double") / F.col("net_sales_pp").cast("double"),
    )
    return totals.withColumn("fx_pct", pct)


def acquisition_disposition_summary(growth_lines: DataFrame) -> DataFrame:
    """Acquisition and disposal effects per company and year, with near-miss cluster codes.

    Clusters are matched exactly, as the growth summary does; ``near_miss_rows``
    counts records whose cluster would match after trimming blanks and
    ignoring case ('Acquisition', 'DISPOSITION ') and so fall out of the splits.
    """
    cluster = F.col("mbcluster")
    acq = cluster_is(cluster, S.CLUSTER_ACQUISITION)
    dis = cluster_is(cluster, S.CLUSTER_DISPOSITION)
    normalised = F.upper(F.trim(cluster))
    near_miss = (~acq & ~dis) & normalised.isin(S.CLUSTER_ACQUISITION, S.CLUSTER_DISPOSITION)
    return actual_growth_lines(growth_lines).groupBy(
        F.col("comp_code").alias("COMP_CODE"), F.col("calyear").alias("CALYEAR")
    ).agg(
        as_measure(sum_or_zero(F.col("mbsgavol"))).alias("total_volume"),
        as_measure(sum_or_zero(mask_measure(acq, F.col("mbsgavol")))).alias("vol_acq"),
        as_measure(sum_or_zero(mask_measure(dis, F.col("mbsgavol")))).alias("vol_dis"),
        as_measure(
            sum_or_zero(mask_measure(dis, add_measures(F.col("mbnspi"), F.col("mbconspi"), F.col("mbcusspi"))))
        ).alias("spi_disposition"),
        as_measure(sum_or_zero(mask_measure(dis, F.col("mbsgafx")))).alias("fx_disposition"),
        F.count(F.when(near_miss, F.lit(1))).cast("bigint").alias("near_miss_rows"),
    )
