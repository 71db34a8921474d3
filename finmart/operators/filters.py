"""Row filters of the P&L branch.

The three code filters compare raw source text with ``IN`` lists, so Catalyst
pushes them into the Parquet scan; a NULL code never passes. The currency
filter reads a derived key and runs right above the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart import schema as S
from finmart.functions import concat_currency_key


def filter_versions(df: DataFrame, allowed: Iterable[str] = S.PNL_VERSIONS, column: str = "version") -> DataFrame:
    """Keep reported versions (exact text; NULL is dropped)."""
    return df.where(F.col(column).isin(*allowed))


def filter_multi_pack(df: DataFrame, allowed: Iterable[str] = S.MULTI_PACK_FLAGS, column: str = "multi_pack_flag") -> DataFrame:
    """Keep multi-pack flags accepted for reporting (NULL is dropped)."""
    return df.where(F.col(column).isin(*allowed))


def filter_intercompany(
    df: DataFrame, allowed: Iterable[str] = S.INTER_COMPANY_FLAGS, column: str = "inter_company_flag"
) -> DataFrame:
    """Keep inter-company flags accepted for reporting (NULL is dropped)."""
    return df.where(F.col(column).isin(*allowed))


def filter_currency_duplicates(df: DataFrame, flag: str = "currency_flag", currency: str = "currency") -> DataFrame:
    """Drop local-currency lines that repeat the USD group-currency line.

    The flag and currency are concatenated first, so a row with either one
    NULL gives a NULL key and is dropped too.
    """
    return df.where(concat_currency_key(F.col(flag), F.col(currency)) != F.lit(S.DUPLICATE_CURRENCY_KEY))


def pnl_reporting_filter(df: DataFrame) -> DataFrame:
    """All four filters of the P&L summary: versions, multi-pack, inter-company, currency."""
    return filter_currency_duplicates(filter_intercompany(filter_multi_pack(filter_versions(df))))


def actual_group_currency_lines(df: DataFrame) -> DataFrame:
    """Reported P&L lines of actuals in group currency (USD)."""
    return pnl_reporting_filter(df).where((F.col("currency_flag") == F.lit("GC")) & (F.col("version") == F.lit("")))


def loaded_since(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows whose load time is at or after ``cutoff`` (an aware datetime or timestamp)."""
    return df.where(F.col(column) >= F.lit(cutoff))


def loaded_before(df: DataFrame, column: str, cutoff) -> DataFrame:
    """Rows whose load time is before ``cutoff``."""
    return df.where(F.col(column) < F.lit(cutoff))
