"""Where customers leave gaps in the range that their neighbours buy."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.operators import actual_group_currency_lines
from finmart.session import staged


def distribution_gaps(pnl_lines: DataFrame, first: str, last: str, most: int = 10) -> DataFrame:
    """For each customer the sub-brands that most others of its retail environment buy and it does not.

    Counts actual group-currency lines of the months from ``first`` to ``last``. A customer belongs to
    every environment that its lines name, and buys a sub-brand if its net sales of it are above zero.
    Gaps are ranked by the number of buying customers, then their net sales, then the code; NULL and ''
    are no customer, sub-brand or environment.

    A customer does not count among the buyers of its own gaps, so an environment has one ranking for
    all its customers. It is as long as the range of sub-brands, and each customer takes the first
    entries that it does not buy: no customer is ever paired with another.
    """

    def named(column: str) -> Column:
        return F.coalesce(F.col(column) != "", F.lit(False))

    lines = actual_group_currency_lines(pnl_lines).where(F.col("calendar_month_year").between(first, last) & named("customer"))
    bought = lines.where(named("sub_brand")).groupBy(F.col("customer").alias("Customer"), F.col("sub_brand").alias("SUB_BRAND"))
    bought = staged(bought.agg(F.sum("net_sales").alias("net_sales")).where("net_sales > 0"), "bought")
    members = lines.where(named("retail_environment_middleman")).select(
        F.col("retail_environment_middleman").alias("RETAIL_ENVIRONMENT"), F.col("customer").alias("Customer")
    ).distinct()
    sold = members.join(bought, "Customer").groupBy("RETAIL_ENVIRONMENT", "SUB_BRAND").agg(
        (-F.count("*")).alias("buyers"), (-F.sum("net_sales")).alias("sales")
    )
    ranking = sold.groupBy("RETAIL_ENVIRONMENT").agg(F.sort_array(F.collect_list(F.struct("buyers", "sales", "SUB_BRAND"))).alias("ranking"))
    own = bought.groupBy("Customer").agg(F.collect_set("SUB_BRAND").alias("own"))
    gaps = F.filter("ranking", lambda r: ~F.array_contains(F.coalesce("own", F.expr("CAST(array() AS array<string>)")), r["SUB_BRAND"]))
    found = members.join(own, "Customer", "left").join(ranking, "RETAIL_ENVIRONMENT")
    return found.select("RETAIL_ENVIRONMENT", "Customer", F.posexplode(F.slice(gaps, 1, most)).alias("place", "gap")).select(
        "RETAIL_ENVIRONMENT",
        "Customer",
        (F.col("place") + 1).alias("rank"),
        "gap.SUB_BRAND",
        (-F.col("gap.buyers")).alias("buying_customers"),
        (-F.col("gap.sales")).cast(S.MEASURE_TYPE).alias("their_net_sales"),
    )
