"""Padding and stacking of the two branches into the reporting table.

Each branch is projected onto the full reporting schema with one projection
(typed NULL dimensions, typed zero measures), then the two are stacked with
``unionByName``. Padding happens after aggregation, so no padded column is
ever shuffled.

Two options choose between the model as published and a corrected reading:

``align_geography``
    The published model stacks the growth branch by position, which shifts
    three geography columns: growth rows carry the region name under
    ``Sales Organization``, the country code under ``REGION`` and NULL under
    ``COUNTRY_ABBR``. ``False`` (default) reproduces that; ``True`` aligns the
    columns by name.
``category_label``
    ``"code"`` (default) fills ``CATEGORY_DESC`` with the category code, or
    'Other' when it is missing, as published; ``"description"`` applies the same
    rule to the real category description.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finmart import schema as S
from finmart.functions import sql
from finmart.functions import stamp_build_source, stamp_ingestion_time

CATEGORY_LABELS = ("code", "description")


def _category_desc(category_label: str) -> str:
    if category_label not in CATEGORY_LABELS:
        raise ValueError(f"category_label must be one of {CATEGORY_LABELS}")
    source = "CATEGORY" if category_label == "code" else "CATEGORY_DESC"
    return sql.category_or_other(sql.quote(source))


def _project(df: DataFrame, exprs: list[str]) -> DataFrame:
    """One SQL projection over ``df`` (a single call however wide)."""
    return df.sparkSession.sql("SELECT " + ",\n  ".join(exprs) + "\nFROM {branch}", branch=df)


def pad_pnl_branch(pnl_summary: DataFrame, category_label: str = "code") -> DataFrame:
    """P&L summary projected onto the reporting schema (159 columns)."""
    have = set(pnl_summary.columns)
    exprs = []
    for name in S.MART_DIMENSIONS:
        if name == "CATEGORY_DESC":
            exprs.append(sql.aliased(_category_desc(category_label), name))
        elif name in have:
            exprs.append(sql.quote(name))
        else:
            exprs.append(sql.aliased(sql.null_string(), name))
    exprs += [sql.aliased(sql.zero_measure(), name) for name in S.GROWTH_MEASURE_NAMES]
    exprs += [sql.quote(name) for name in S.MART_PNL_MEASURES]
    return _project(pnl_summary, exprs)


def pad_growth_branch(
    growth_summary: DataFrame, align_geography: bool = False, category_label: str = "code"
) -> DataFrame:
    """Growth summary projected onto the reporting schema (159 columns)."""
    have = set(growth_summary.columns)
    shifted = {} if align_geography else {
        "Sales Organization": sql.quote("REGION"),
        "REGION": sql.quote("COUNTRY_ABBR"),
        "COUNTRY_ABBR": sql.null_string(),
    }
    exprs = []
    for name in S.MART_DIMENSIONS:
        if name == "CATEGORY_DESC":
            exprs.append(sql.aliased(_category_desc(category_label), name))
        elif name in shifted:
            exprs.append(sql.aliased(shifted[name], name))
        elif name in have:
            exprs.append(sql.quote(name))
        else:
            exprs.append(sql.aliased(sql.null_string(), name))
    exprs += [sql.quote(name) for name in S.GROWTH_MEASURE_NAMES]
    exprs += [sql.aliased(sql.zero_measure(), name) for name in S.MART_PNL_MEASURES]
    return _project(growth_summary, exprs)


def union_all_facts(pnl_branch: DataFrame, growth_branch: DataFrame) -> DataFrame:
    """Stack the two padded branches, keeping duplicates."""
    return pnl_branch.unionByName(growth_branch)


def add_audit_columns(df: DataFrame, incremental: bool = False, ingestion_time=None) -> DataFrame:
    """Append the load timestamp and the build tag."""
    return df.select(
        "*",
        stamp_ingestion_time(ingestion_time).alias("INGESTION_TIME"),
        stamp_build_source(incremental).alias("BUILD_SOURCE"),
    )
