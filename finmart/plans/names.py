"""Names as they were: what a code was called in each period, taken from the P&L lines of that time.

The masters only hold today's texts. P&L lines carry the texts of the day they were posted, so the name
on most lines of a month is the name of that month.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions import as_measure, sum_or_zero
from finmart.session import staged


def name_history(pnl_lines: DataFrame, code: str, text: str) -> DataFrame:
    """Every name of a code with the months it was valid: (code, name, valid_from, valid_until).

    The name of a month is the text on most of its lines, the smallest one among equals; trailing blanks
    do not count, and lines without a code or a text say nothing. A name lasts until the month that
    first has another (``valid_until`` excludes it; NULL for the present name). The first name also
    stands for all earlier months: its ``valid_from`` is ''.
    """
    named = pnl_lines.select(F.col(code).alias("code"), F.col("calendar_month_year").alias("month"), F.rtrim(text).alias("name"))
    votes = named.where("code IS NOT NULL AND name <> ''").groupBy("code", "month", "name").agg(F.count("*").alias("n"))
    monthly = votes.groupBy("code", "month").agg(F.min(F.struct(-F.col("n"), "name"))["name"].alias("name"))
    months = Window.partitionBy("code").orderBy("month")  # a calendar for each code
    changes = monthly.withColumn("former", F.lag("name").over(months)).where("former IS NULL OR former <> name")
    return changes.select(
        "code",
        "name",
        F.when(F.col("former").isNull(), "").otherwise(F.col("month")).alias("valid_from"),
        F.lead("month").over(months).alias("valid_until"),
    )


def growth_by_period_names(growth_lines: DataFrame, pnl_lines: DataFrame) -> DataFrame:
    """Actual USD growth net sales by year, country and sub-brand, under the names in use in each month.

    Codes that no P&L line names give NULL. The history is written once and joined on the code and the
    validity, after the growth lines were summed per month and code; every line counts exactly once.
    """
    country = staged(name_history(pnl_lines, "company_code", "country_description"), "country-names")
    brand = staged(name_history(pnl_lines, "sub_brand", "sub_brand_description"), "sub-brand-names")
    sums = growth_lines.where("mb_pvcp = '' AND currency = 'USD'").groupBy("calyear", "calmonth", "comp_code", "zsubbr").agg(
        F.count("*").alias("n"), F.sum("mbns_cp").alias("cp"), F.sum("mbns_pp").alias("pp")
    )
    for names, code, out in ((country, "comp_code", "COUNTRY"), (brand, "zsubbr", "SUB_BRAND_DESC")):
        valid = (F.col(code) == F.col("code")) & (F.col("calmonth") >= F.col("valid_from"))
        valid &= F.col("valid_until").isNull() | (F.col("calmonth") < F.col("valid_until"))
        sums = sums.join(names, valid, "left").withColumnRenamed("name", out).drop("code", "valid_from", "valid_until")
    return sums.groupBy(F.col("calyear").alias("YEAR"), "COUNTRY", "SUB_BRAND_DESC").agg(
        F.sum("n").alias("n_rows"),
        as_measure(sum_or_zero(F.col("cp"))).alias("net_sales_cp"),
        as_measure(sum_or_zero(F.col("pp"))).alias("net_sales_pp"),
    )
