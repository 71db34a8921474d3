"""Column expressions of the finance model.

All are built-in Spark expressions, so they stay in the JVM and inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from finmart import schema as S


def concat_currency_key(flag: Column, currency: Column) -> Column:
    """Currency flag and currency joined with no separator; NULL if either is NULL.

    ``concat`` (not ``concat_ws``) keeps the NULL, so a row with a missing flag
    or currency fails any comparison made with the key.
    """
    return F.concat(flag, currency)


def decode_version(version: Column) -> Column:
    """Scenario label of a version code; unknown codes (and NULL) pass unchanged."""
    expr = None
    for code, label in S.VERSION_LABELS.items():
        cond = version == F.lit(code)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(version)


def blank_to_sentinel(value: Column) -> Column:
    """The empty string becomes the text 'NULL'; a real NULL stays NULL."""
    return F.when(value == F.lit(""), F.lit("NULL")).otherwise(value)


def category_or_other(code: Column) -> Column:
    """A missing category (NULL, '' or the text 'NULL') is labelled 'Other'."""
    missing = code.isNull() | code.isin(*S.CATEGORY_MISSING_CODES)
    return F.when(missing, F.lit(S.CATEGORY_OTHER)).otherwise(code)


def zero_if_null(value: Column) -> Column:
    """NULL becomes zero of the same type."""
    return F.coalesce(value, F.lit(0).cast(S.MEASURE_TYPE))


def as_measure(value: Column) -> Column:
    """Cast an amount to the published measure type."""
    return value.cast(S.MEASURE_TYPE)


def mask_measure(condition: Column, value: Column) -> Column:
    """The value where ``condition`` holds, else NULL (a CASE with no ELSE)."""
    return F.when(condition, value)


def add_measures(*values: Column) -> Column:
    """NULL-propagating sum of several amounts: one NULL voids the total."""
    total = values[0]
    for v in values[1:]:
        total = total + v
    return total


def sum_or_zero(value: Column) -> Column:
    """Sum ignoring NULLs; an all-NULL or empty group gives 0."""
    return zero_if_null(F.sum(value))


def commercial_investment(parts: Iterable[str] = S.COMMERCIAL_INVESTMENT_PARTS) -> Column:
    """Aggregate: zero-filled sums of the investment parts, added together."""
    return add_measures(*[sum_or_zero(F.col(p)) for p in parts])


def cluster_is(cluster: Column, value: str) -> Column:
    """Exact match of the portfolio cluster (case and blanks matter)."""
    return cluster == F.lit(value)


def stamp_ingestion_time(at=None) -> Column:
    """One statement-wide timestamp: the given one, or the query's current time."""
    if at is None:
        return F.current_timestamp()
    return F.lit(at).cast("timestamp")


def stamp_build_source(incremental: bool) -> Column:
    """Build tag of the load: 'incremental' or 'full'."""
    return F.lit(S.BUILD_INCREMENTAL if incremental else S.BUILD_FULL)


def null_string() -> Column:
    """A typed string NULL for padding."""
    return F.lit(None).cast("string")


def zero_measure() -> Column:
    """A typed zero measure for padding."""
    return F.lit(0).cast(S.MEASURE_TYPE)


def null_safe_key_match(left_cols: list[Column], right_cols: list[Column], null_safe: bool = True) -> Column:
    """Join condition over several key columns; NULL equals NULL when ``null_safe``."""
    cond = None
    for lc, rc in zip(left_cols, right_cols):
        c = lc.eqNullSafe(rc) if null_safe else (lc == rc)
        cond = c if cond is None else cond & c
    return cond
