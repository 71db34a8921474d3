"""What late lines will still add to closed months, from how earlier months grew (a chain ladder)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import as_measure, sum_or_zero
from finmart.operators import actual_group_currency_lines, loaded_before
from finmart.session import staged


def _month(text: Column) -> Column:
    """Months since year 0 of a text such as 202311."""
    return F.substring(text, 1, 4).cast("int") * 12 + F.substring(text, 5, 2).cast("int")


def growth_factors(net_sales: DataFrame) -> DataFrame:
    """By how much net sales grow from one month of age to the next: (age, factor).

    ``net_sales`` holds sums per age of the period and age of the line. An age is measured on all periods
    that are older; without positive sums on both sides it counts as no growth.
    """
    ages = net_sales.groupBy("period_age", "line_age").agg(F.sum("net_sales").alias("net_sales"))  # a calendar squared
    steps = ages.where("period_age > 1").select("line_age", "net_sales", F.explode(F.expr("sequence(1, period_age - 1)")).alias("age"))
    sums = steps.groupBy("age").agg(
        *[F.sum(F.when(F.col("line_age") <= F.col("age") + more, F.col("net_sales"))).cast("double").alias(f"s{more}") for more in (0, 1)]
    )
    return sums.select("age", F.when((F.col("s0") > 0) & (F.col("s1") > 0), F.col("s1") / F.col("s0")).otherwise(1.0).alias("factor"))


def late_line_accrual(pnl_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Each company's known actual net sales of every closed month, and what late lines should still add.

    ``as_of`` is the start of a month: lines loaded before it are known, and months that ended at least
    a month earlier are closed. A line's age is the number of months from its period to its load, at
    least 1; a period's age counts to the month before ``as_of``. Known net sales grow by the factors of
    all ages from the period's own on.
    """
    last = as_of.astimezone(dt.timezone.utc) - dt.timedelta(days=1)
    now = last.year * 12 + last.month
    lines = loaded_before(actual_group_currency_lines(pnl_lines), S.PNL_LOAD_TIME, as_of)
    period = _month(F.col("calendar_month_year"))
    load = F.year(S.PNL_LOAD_TIME) * 12 + F.month(S.PNL_LOAD_TIME)
    closed = lines.where(F.col("calendar_month_year") < F.lit(f"{last:%Y%m}")).groupBy(
        F.col("company_code").alias("COMP_CODE"),
        F.col("calendar_month_year").alias("CALYEARMONTH"),
        (F.lit(now) - period).alias("period_age"),
        F.greatest(load - period, F.lit(1)).alias("line_age"),
    )
    known = staged(closed.agg(sum_or_zero(F.col("net_sales")).alias("net_sales")), "known-net-sales")
    factors = growth_factors(known)
    ages = known.select("period_age").distinct()
    whole = ages.join(factors, F.col("age") >= F.col("period_age"), "left").groupBy("period_age").agg(F.product("factor").alias("whole"))
    totals = known.groupBy("COMP_CODE", "CALYEARMONTH", "period_age").agg(as_measure(sum_or_zero(F.col("net_sales"))).alias("net_sales_known"))
    accrual = F.round(F.col("net_sales_known").cast("double") * (F.coalesce("whole", F.lit(1.0)) - 1), 2)
    return totals.join(whole, "period_age", "left").select("COMP_CODE", "CALYEARMONTH", "net_sales_known", accrual.alias("accrual"))
