"""Master-data lookups and the left joins that label growth rows.

The masters are fixed-size tables (tens of companies, thousands of
materials), so the joins run after the growth aggregation and carry no hint:
Catalyst broadcasts a master when its estimated size is under
``spark.sql.autoBroadcastJoinThreshold`` and AQE re-checks with runtime sizes,
falling back to a sort-merge join otherwise. A hint would force a broadcast
whatever the size.

Lookups are distinct on the (code, text) pair, not on the code, and the company
master is not deduplicated: a code with two rows repeats the fact row, exactly
as a SQL left join does. The audits in :mod:`finmart.plans.audits` report such
codes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart import schema as S


def distinct_lookup(material: DataFrame, code_col: str, text_col: str, code_name: str, text_name: str) -> DataFrame:
    """Distinct (code, description) pairs of one product level."""
    return material.select(F.col(code_col).alias(code_name), F.col(text_col).alias(text_name)).distinct()


def product_level_lookups(material: DataFrame) -> list[tuple[str, DataFrame]]:
    """One lookup per product level, keyed by the level's output code name."""
    return [
        (code_name, distinct_lookup(material, code_col, text_col, code_name, text_name))
        for _, code_col, text_col, code_name, text_name in S.PRODUCT_LEVELS
    ]


def company_lookup(company: DataFrame) -> DataFrame:
    """Company attributes renamed for the report, one row per master row."""
    return company.select(
        F.col("comp_code").alias("COMP_CODE"),
        F.col("comp_code_desc").alias("COMP_CODE_DESC"),
        *[F.col(src).alias(out) for out, src in S.COMPANY_ATTRIBUTES],
    )


def join_company(growth: DataFrame, company: DataFrame) -> DataFrame:
    """Left-join company attributes on ``COMP_CODE``; misses and NULL codes give NULLs."""
    return growth.join(company_lookup(company), on="COMP_CODE", how="left")


def join_product_descriptions(growth: DataFrame, material: DataFrame) -> DataFrame:
    """Left-join the four product descriptions, each on its own level's code."""
    out = growth
    for code_name, lookup in product_level_lookups(material):
        out = out.join(lookup, on=code_name, how="left")
    return out


def count_matches(groups: DataFrame, company_codes: DataFrame, material_sales: DataFrame) -> DataFrame:
    """Adds ``matches``: how many reporting rows a growth group becomes when it is labelled.

    That is the product of the master rows that match each of its codes, 1 for a miss, so no row has
    to be repeated to be counted.
    """
    counts = [
        company_codes.where(F.col("comp_code").isNotNull()).groupBy(F.col("comp_code").alias("COMP_CODE")).agg(F.count("*").alias("m_company"))
    ]
    for level, code, text, name, _ in S.PRODUCT_LEVELS:
        pairs = material_sales.where(F.col(code).isNotNull()).select(F.col(code).alias(name), text).distinct()
        counts.append(pairs.groupBy(name).agg(F.count("*").alias(f"m_{level}")))
    factors = [c.columns[1] for c in counts]
    for table in counts:
        groups = groups.join(table, table.columns[0], "left")
    product = " * ".join(f"coalesce({f}, 1)" for f in factors)
    return groups.withColumn("matches", F.expr(product)).drop(*factors)
