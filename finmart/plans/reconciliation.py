"""Cross-checks between the P&L and the growth data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import as_measure, sum_or_zero
from finmart.operators import actual_group_currency_lines


def pnl_growth_reconciliation(pnl_lines: DataFrame, growth_lines: DataFrame) -> DataFrame:
    """Actual USD net sales in the P&L against current-period net sales in the growth data.

    Per company and month found on either side. The sides are stacked as
    tagged amounts and grouped once, which is an outer match without a join.
    """
    zero = F.lit(0).cast(S.MEASURE_TYPE)
    pnl = actual_group_currency_lines(pnl_lines).select(
        F.col("company_code").alias("company_code"),
        F.col("calendar_month_year").alias("period"),
        F.col("net_sales").cast(S.MEASURE_TYPE).alias("pnl_amount"),
        zero.alias("growth_amount"),
    )
    growth = growth_lines.where((F.col("mb_pvcp") == F.lit("")) & (F.col("currency") == F.lit("USD"))).select(
        F.col("comp_code").alias("company_code"),
        F.col("calmonth").alias("period"),
        zero.alias("pnl_amount"),
        F.col("mbns_cp").cast(S.MEASURE_TYPE).alias("growth_amount"),
    )
    totals = (
        pnl.unionByName(growth)
        .groupBy("company_code", "period")
        .agg(
            as_measure(sum_or_zero(F.col("pnl_amount"))).alias("pnl_net_sales"),
            as_measure(sum_or_zero(F.col("growth_amount"))).alias("growth_net_sales_cp"),
        )
    )
    return totals.withColumn("difference", as_measure(F.col("pnl_net_sales") - F.col("growth_net_sales_cp")))
