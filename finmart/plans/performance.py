"""Reports on reported actual lines in group currency: restatements, hierarchy, materials, forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.functions import as_measure, category_or_other, sum_or_zero
from finmart.operators import actual_group_currency_lines, loaded_before

CUSTOMER_LEVELS = 5


def _total(amount: str, name: str | None = None) -> Column:
    return as_measure(sum_or_zero(F.col(amount))).alias(name or amount)


def _number(amount: str) -> Column:
    return F.col(amount).cast("double")


def closed_period_restatements(pnl_lines: DataFrame) -> DataFrame:
    """How a company's net sales of a month changed as late lines arrived, per month of loading.

    Load months are in UTC. `restated` is what is known less what the first load month gave. The
    running sums go over load months, so their windows stay small whatever the number of lines.
    """
    loaded = F.date_format(F.to_utc_timestamp("load_time", F.current_timezone()), "yyyyMM")
    changes = actual_group_currency_lines(pnl_lines).groupBy(
        F.col("company_code").alias("COMP_CODE"),
        F.col("calendar_month_year").alias("CALYEARMONTH"),
        loaded.alias("LOAD_MONTH"),
    ).agg(F.count("*").alias("n_lines"), _total("net_sales", "net_sales_change"))
    so_far = Window.partitionBy("COMP_CODE", "CALYEARMONTH").orderBy("LOAD_MONTH")
    known = changes.withColumn("net_sales_known", as_measure(F.sum("net_sales_change").over(so_far)))
    return known.withColumn(
        "restated", as_measure(F.col("net_sales_known") - F.first("net_sales_known").over(so_far))
    )


def customer_hierarchy_pnl(pnl_lines: DataFrame) -> DataFrame:
    """Net sales, trade terms and margin of every node of the customer hierarchy, per year.

    Level 0 is the whole year; columns below a node's level are NULL. Lines are summed per lowest
    node first, and only those sums are repeated for the levels above.
    """
    codes = [f"CUST_HIER_LVL_{i}" for i in range(1, CUSTOMER_LEVELS + 1)]
    lowest = actual_group_currency_lines(pnl_lines).groupBy(
        F.col("calendar_year").alias("YEAR"), *[F.col(c.lower()).alias(c) for c in codes]
    ).agg(_total("gross_sales_net", "gross_sales"), _total("gross_to_net"), _total("net_sales"), _total("margin"))
    levels = lowest.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(CUSTOMER_LEVELS))))
    nodes = levels.groupBy(
        "YEAR", "level", *[F.when(F.col("level") >= i, F.col(c)).alias(c) for i, c in enumerate(codes, 1)]
    ).agg(*[_total(a) for a in ("gross_sales", "gross_to_net", "net_sales", "margin")])

    above = nodes.select(
        F.col("YEAR").alias("parent_year"), (F.col("level") + 1).alias("below"),
        *[F.col(c).alias(f"parent_{i}") for i, c in enumerate(codes, 1)], F.col("net_sales").alias("parent_net_sales"),
    )
    of_parent = (F.col("YEAR") == F.col("parent_year")) & (F.col("level") == F.col("below"))
    for i, c in enumerate(codes, 1):
        of_parent &= F.when(F.col("level") > i, F.col(c)).eqNullSafe(F.col(f"parent_{i}"))
    return nodes.join(above, of_parent, "left").select(
        "YEAR", "level", *codes, "gross_sales", "gross_to_net", "net_sales", "margin",
        F.try_divide(_number("gross_to_net"), _number("gross_sales")).alias("trade_rate"),
        F.try_divide(_number("net_sales"), _number("parent_net_sales")).alias("share_of_parent"),
    )


def material_contribution(pnl_lines: DataFrame) -> DataFrame:
    """Yearly contribution of each material after its own and its share of sub-brand advertising.

    Advertising without a material is shared among the sub-brand's materials with positive net
    sales, in proportion to them. The row without material gives away what the others receive.
    """
    parts = actual_group_currency_lines(pnl_lines).groupBy(
        F.col("calendar_year").alias("YEAR"), "sub_brand", F.when(F.col("material") != "", F.col("material")).alias("Material")
    ).agg(_total("net_sales"), _total("margin"), _total("total_advertising", "own_advertising"))
    named, sales = F.col("Material").isNotNull(), F.col("net_sales")
    pools = parts.groupBy(F.col("YEAR").alias("pool_year"), F.col("sub_brand").alias("pool_brand")).agg(
        F.sum(F.when(~named, F.col("own_advertising"))).cast("double").alias("pool"),
        F.sum(F.when(named & (sales > 0), sales)).cast("double").alias("base"),
    )
    same = (F.col("YEAR") == F.col("pool_year")) & F.col("sub_brand").eqNullSafe(F.col("pool_brand"))
    received = F.when(named & (sales > 0), F.col("pool") * _number("net_sales") / F.col("base"))
    given = F.when(~named & (F.col("base") > 0), -F.col("pool"))
    totals = parts.join(pools, same).groupBy("YEAR", "Material").agg(
        _total("net_sales"), _total("margin"), _total("own_advertising"),
        F.coalesce(F.sum(F.coalesce(received, given)), F.lit(0.0)).alias("shared"),
    )
    kept = (F.col("margin") - F.col("own_advertising")).cast("double") - F.col("shared")
    return totals.select(
        "YEAR", "Material", "net_sales", "margin", "own_advertising",
        F.round("shared", 4).alias("shared_advertising"), F.round(kept, 4).alias("contribution"),
    )


def price_volume_mix(pnl_lines: DataFrame) -> DataFrame:
    """Each category's change in net sales on the year before, by volume, price, mix and range.

    Of the year before only the months count that the year itself has reached. Materials sold in
    both years with positive tons carry the volume, price and mix effects.
    """
    months = actual_group_currency_lines(pnl_lines).where(F.col("calendar_year").rlike("^[0-9]{4}$")).groupBy(
        "calendar_year", "calendar_month", category_or_other(F.col("category")).alias("CATEGORY"), F.col("material").alias("Material")
    ).agg(_total("net_sales"), _total("tons"), F.count("*").alias("n"))
    next_year = F.lpad((F.col("calendar_year").cast("int") + 1).cast("string"), 4, "0")
    reached = months.groupBy(F.col("calendar_year").alias("YEAR")).agg(F.max("calendar_month").alias("reached"))
    reached = reached.join(months.select(next_year.alias("YEAR")).distinct(), "YEAR", "left_semi")
    sides = months.select("*", F.explode(F.array(F.lit(0), F.lit(1))).alias("now")).withColumn(
        "YEAR", F.when(F.col("now") == 1, F.col("calendar_year")).otherwise(next_year)
    )
    sides = sides.join(reached, "YEAR").where("now = 1 or calendar_month <= reached")

    def side(amount: str, now: int) -> Column:
        return sum_or_zero(F.when(F.col("now") == now, F.col(amount)))

    materials = sides.groupBy("YEAR", "CATEGORY", "Material").agg(
        *[as_measure(side(a, k)).alias(f"{x}{k}") for a, x in (("net_sales", "s"), ("tons", "v")) for k in (0, 1)],
        *[F.count_if(F.col("now") == k).alias(f"n{k}") for k in (0, 1)],
    )
    named = F.coalesce(F.col("Material") != "", F.lit(False))
    kind = (
        F.when(named & (F.col("v0") > 0) & (F.col("v1") > 0), "regular")
        .when(named & (F.col("n0") == 0), "new").when(named & (F.col("n1") == 0), "dropped").otherwise("other")
    )

    def of(which: str, value: Column) -> Column:
        return sum_or_zero(F.when(F.col("kind") == which, value))

    regular = F.col("kind") == "regular"
    totals = materials.withColumn("kind", kind).groupBy("YEAR", "CATEGORY").agg(
        _total("s0", "net_sales_pp"), _total("s1", "net_sales_cp"),
        *[F.sum(F.when(regular, F.col(x))).cast("double").alias(x.upper()) for x in ("s0", "s1", "v0", "v1")],
        F.sum(F.when(regular, _number("v1") * _number("s0") / _number("v0"))).alias("at_old_prices"),
        as_measure(of("new", F.col("s1"))).alias("new_materials"),
        as_measure(of("dropped", -F.col("s0"))).alias("dropped_materials"),
        as_measure(of("other", F.col("s1") - F.col("s0"))).alias("other_change"),
    )

    def effect(sql: str, name: str) -> Column:
        return F.coalesce(F.round(F.expr(sql), 4), F.lit(0.0)).alias(name)

    return totals.select(
        "YEAR", "CATEGORY", "net_sales_pp", "net_sales_cp",
        effect("(`V1` - `V0`) * `S0` / `V0`", "volume_effect"),
        effect("`S1` - at_old_prices", "price_effect"),
        effect("at_old_prices - `V1` * `S0` / `V0`", "mix_effect"),
        "new_materials", "dropped_materials", "other_change",
    )


def net_sales_forecast(pnl_lines: DataFrame, as_of: dt.date, months: int = 6, history: int = 12) -> DataFrame:
    """Each company's expected net sales for `months` months from the one before `as_of` on.

    Uses lines loaded before the month of `as_of` only. The forecast is the company's mean month
    over the last `history` complete months, or since its first one in them; 0 without sales there.
    """
    cutoff = dt.datetime(as_of.year, as_of.month, 1, tzinfo=dt.timezone.utc)
    start = as_of.year * 12 + as_of.month - 2  # months since year 0 of the first one to forecast
    month = "try_cast(substr(calendar_month_year, 1, 4) as int) * 12 + try_cast(substr(calendar_month_year, 5) as int) - 1"
    known = loaded_before(actual_group_currency_lines(pnl_lines), "load_time", cutoff).withColumn("month", F.expr(month))
    recent = F.col("month").between(start - history, start - 1)
    levels = known.groupBy(F.col("company_code").alias("COMP_CODE")).agg(
        sum_or_zero(F.when(recent, F.col("net_sales"))).cast("double").alias("sold"),
        F.coalesce(F.lit(start) - F.min(F.when(recent, F.col("month"))), F.lit(1)).alias("n_months"),
    )
    ahead = F.explode(F.sequence(F.lit(start), F.lit(start + months - 1))).alias("month")
    return levels.select("*", ahead).select(
        "COMP_CODE",
        F.format_string("%04d%02d", F.floor(F.col("month") / 12), F.col("month") % 12 + 1).alias("CALYEARMONTH"),
        (F.col("sold") / F.col("n_months")).alias("forecast"),
    )
