"""P&L jobs: the 48-dimension summary and reports over reported P&L lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.functions import as_measure, commercial_investment, decode_version, sum_or_zero
from finmart.operators import actual_group_currency_lines, agg_pnl_wide, pnl_reporting_filter


def pnl_summary(pnl_lines: DataFrame) -> DataFrame:
    """P&L lines filtered for reporting and summed over 48 dimensions (144 columns).

    Steps: keep reported versions, accepted multi-pack and inter-company flags,
    drop local-currency lines that repeat the USD group line; decode the
    version into a scenario label and map empty sales office and geo cluster
    to 'NULL'; then sum 92 amounts (96 published measures) per group.
    Every measure is zero-filled, so no measure is NULL.
    """
    return agg_pnl_wide(pnl_reporting_filter(pnl_lines))


def net_sales_by_month_scenario(pnl_lines: DataFrame) -> DataFrame:
    """Net sales, margin and commercial investment by month, company, currency and scenario.

    Aggregates the reported lines directly on the five columns (one shuffle on
    a narrow key) rather than rolling up the 48-dimension summary; the two are
    equal because every measure is a zero-filled sum.
    """
    return (
        pnl_reporting_filter(pnl_lines)
        .groupBy(
            F.col("calendar_month_year").alias("CALYEARMONTH"),
            F.col("company_code").alias("COMP_CODE"),
            F.col("currency_flag").alias("CURRENCY_FLAG"),
            F.col("currency").alias("CURRENCY"),
            decode_version(F.col("version")).alias("VERSION"),
        )
        .agg(
            as_measure(sum_or_zero(F.col("net_sales"))).alias("NET_SALES"),
            as_measure(sum_or_zero(F.col("margin"))).alias("MARGIN"),
            as_measure(commercial_investment()).alias("COMMERCIAL_INVESTMENT"),
        )
    )


def _named_material(col: str = "material"):
    material = F.col(col)
    return material.isNotNull() & (F.trim(material) != F.lit(""))


def material_lifecycle(pnl_lines: DataFrame) -> DataFrame:
    """First and last month each material sold, active months, companies and lifetime totals.

    Over actual group-currency lines that pass the reporting filter. Distinct
    counts are rewritten by Catalyst into a two-level aggregate, so a material
    with many lines is pre-aggregated per (material, month) before the final
    count.
    """
    lines = actual_group_currency_lines(pnl_lines).where(_named_material())
    return lines.groupBy(F.col("material").alias("Material")).agg(
        F.min("calendar_month_year").alias("first_period"),
        F.max("calendar_month_year").alias("last_period"),
        F.count_distinct("calendar_month_year").cast("int").alias("active_months"),
        F.count_distinct("company_code").cast("int").alias("companies"),
        as_measure(sum_or_zero(F.col("net_sales"))).alias("net_sales"),
        as_measure(sum_or_zero(F.col("tons"))).alias("tons"),
    )


def scenario_variance(pnl_lines: DataFrame) -> DataFrame:
    """Actual net sales and margin against budget and the latest estimates.

    One row per month, company, currency flag and currency with any reported
    line. Each scenario is a conditional sum over the same reported lines, so
    the comparison is one aggregation (one shuffle) rather than a join per
    scenario. Variances are actual minus plan. A scenario without lines has NULL
    amounts, and so have the variances against it.
    """
    version = F.col("version")

    def scenario_sum(code: str, amount: str):
        own = version == F.lit(code)
        return F.when(F.count_if(own) > 0, as_measure(sum_or_zero(F.when(own, F.col(amount)))))

    totals = pnl_reporting_filter(pnl_lines).groupBy(
        F.col("calendar_month_year").alias("CALYEARMONTH"),
        F.col("company_code").alias("COMP_CODE"),
        F.col("currency_flag").alias("CURRENCY_FLAG"),
        F.col("currency").alias("CURRENCY"),
    ).agg(
        scenario_sum("", "net_sales").alias("actual_net_sales"),
        scenario_sum("BNY", "net_sales").alias("budget_net_sales"),
        scenario_sum("E03", "net_sales").alias("mar_le_net_sales"),
        scenario_sum("E05", "net_sales").alias("may_le_net_sales"),
        scenario_sum("E09", "net_sales").alias("sep_le_net_sales"),
        scenario_sum("", "margin").alias("actual_margin"),
        scenario_sum("BNY", "margin").alias("budget_margin"),
    )
    return totals.select(
        "*",
        as_measure(F.col("actual_net_sales") - F.col("budget_net_sales")).alias("net_sales_vs_budget"),
        as_measure(F.col("actual_net_sales") - F.col("mar_le_net_sales")).alias("net_sales_vs_mar_le"),
        as_measure(F.col("actual_net_sales") - F.col("may_le_net_sales")).alias("net_sales_vs_may_le"),
        as_measure(F.col("actual_net_sales") - F.col("sep_le_net_sales")).alias("net_sales_vs_sep_le"),
        as_measure(F.col("actual_margin") - F.col("budget_margin")).alias("margin_vs_budget"),
    )
