"""Readers for the four source tables of the finance model.

Each reader selects only the columns its consumers need, so Parquet reads a
narrow ``ReadSchema`` even when the source is several hundred columns wide, and
reports missing columns by name instead of failing deep inside a plan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from finmart import schema as S

PNL_LINES = "pnl_lines"
GROWTH_LINES = "growth_lines"
MATERIAL_SALES = "material_sales"
COMPANY_CODES = "company_codes"

MATERIAL_COLUMNS = ["mat_sales", "salesorg", "distr_chan"] + [
    c for _, code, text, _, _ in S.PRODUCT_LEVELS for c in (code, text)
]
COMPANY_COLUMNS = ["comp_code", "comp_code_desc"] + [src for _, src in S.COMPANY_ATTRIBUTES] + ["currency"]
GROWTH_COLUMNS = (
    [S.GROWTH_RECORD_ID, S.GROWTH_LOAD_TIME]
    + [src for _, src in S.GROWTH_GROUP_DIMENSIONS if src is not None]
    + list(S.GROWTH_AMOUNTS)
)


# Marks a source given by catalog name rather than by path.
TABLE_PREFIX = "table:"


class MissingColumnsError(ValueError):
    """A source lacks columns that the model reads."""


@dataclass(frozen=True)
class SourcePaths:
    """Locations of the four sources: Parquet paths or globs, or catalog names (see :meth:`in_catalog`)."""

    pnl_lines: str
    growth_lines: str
    material_sales: str
    company_codes: str

    @classmethod
    def in_catalog(cls, pnl_lines: str, growth_lines: str, material_sales: str, company_codes: str) -> "SourcePaths":
        """Sources that are catalog tables or views, by name."""
        return cls(
            pnl_lines=TABLE_PREFIX + pnl_lines,
            growth_lines=TABLE_PREFIX + growth_lines,
            material_sales=TABLE_PREFIX + material_sales,
            company_codes=TABLE_PREFIX + company_codes,
        )

    @classmethod
    def in_folder(cls, folder: str) -> "SourcePaths":
        """Sources stored as ``<folder>/<table>.parquet``."""
        return cls(
            pnl_lines=os.path.join(folder, PNL_LINES + ".parquet"),
            growth_lines=os.path.join(folder, GROWTH_LINES + ".parquet"),
            material_sales=os.path.join(folder, MATERIAL_SALES + ".parquet"),
            company_codes=os.path.join(folder, COMPANY_CODES + ".parquet"),
        )


def require_columns(df: DataFrame, columns: list[str], table: str) -> DataFrame:
    """Fail with the names of any ``columns`` the frame lacks."""
    have = {c.lower() for c in df.columns}
    missing = [c for c in columns if c.lower() not in have]
    if missing:
        raise MissingColumnsError(f"{table} lacks columns: {', '.join(missing)}")
    return df


def _read(spark: SparkSession, path: str) -> DataFrame:
    """A Parquet path or glob, or ``table:<name>`` for a catalog table or view."""
    if path.startswith(TABLE_PREFIX):
        return spark.table(path[len(TABLE_PREFIX):])
    return spark.read.parquet(path)


def read_pnl_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw P&L lines. Consumers select what they need; Parquet prunes the rest."""
    df = _read(spark, path)
    return require_columns(df, S.pnl_source_columns() + [S.PNL_RECORD_ID, S.PNL_LOAD_TIME], PNL_LINES)


def read_growth_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw growth records (codes only)."""
    df = _read(spark, path)
    return require_columns(df, GROWTH_COLUMNS, GROWTH_LINES)


def read_material_sales(spark: SparkSession, path: str) -> DataFrame:
    """Product master: one row per material, sales organisation and channel."""
    df = _read(spark, path)
    return require_columns(df, MATERIAL_COLUMNS, MATERIAL_SALES).select(*MATERIAL_COLUMNS)


def read_company_codes(spark: SparkSession, path: str) -> DataFrame:
    """Company master, read as delivered (not deduplicated)."""
    df = _read(spark, path)
    return require_columns(df, COMPANY_COLUMNS, COMPANY_CODES).select(*COMPANY_COLUMNS)


class Sources:
    """The four source DataFrames of the model.

    Built from DataFrames, or from paths with :meth:`read`; a table given by
    path is opened on first use, so a job reads only the tables it needs.
    """

    def __init__(self, pnl_lines=None, growth_lines=None, material_sales=None, company_codes=None, *, spark=None, paths=None):
        self._frames = {
            PNL_LINES: pnl_lines,
            GROWTH_LINES: growth_lines,
            MATERIAL_SALES: material_sales,
            COMPANY_CODES: company_codes,
        }
        self._spark = spark
        self._paths = paths

    def _get(self, name: str, reader) -> DataFrame:
        if self._frames[name] is None:
            if self._paths is None:
                raise ValueError(f"no {name} given")
            self._frames[name] = reader(self._spark, getattr(self._paths, name))
        return self._frames[name]

    @property
    def pnl_lines(self) -> DataFrame:
        return self._get(PNL_LINES, read_pnl_lines)

    @property
    def growth_lines(self) -> DataFrame:
        return self._get(GROWTH_LINES, read_growth_lines)

    @property
    def material_sales(self) -> DataFrame:
        return self._get(MATERIAL_SALES, read_material_sales)

    @property
    def company_codes(self) -> DataFrame:
        return self._get(COMPANY_CODES, read_company_codes)

    def replace(self, **frames: DataFrame) -> "Sources":
        """A copy with some tables replaced by other DataFrames."""
        out = Sources(spark=self._spark, paths=self._paths)
        out._frames = dict(self._frames)
        out._frames.update(frames)
        return out

    @classmethod
    def read(cls, spark: SparkSession, paths: SourcePaths) -> "Sources":
        return cls(spark=spark, paths=paths)

    @classmethod
    def from_place(cls, spark: SparkSession, place: str) -> "Sources":
        """The sources of a folder, or of a database of the catalog, given as ``table:<database>``."""
        if not place.startswith(TABLE_PREFIX):
            return cls.from_folder(spark, place)
        database = place[len(TABLE_PREFIX):]
        names = [f"{database}.{name}" for name in (PNL_LINES, GROWTH_LINES, MATERIAL_SALES, COMPANY_CODES)]
        return cls.read(spark, SourcePaths.in_catalog(*names))

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str) -> "Sources":
        return cls.read(spark, SourcePaths.in_folder(folder))
