"""Sources (Parquet readers) and sinks (full and delete-then-insert loads)."""

from finmart.sources.tables import (
    COMPANY_CODES,
    GROWTH_LINES,
    MATERIAL_SALES,
    PNL_LINES,
    MissingColumnsError,
    SourcePaths,
    Sources,
    read_company_codes,
    read_growth_lines,
    read_material_sales,
    read_pnl_lines,
    require_columns,
)

__all__ = [
    "COMPANY_CODES",
    "GROWTH_LINES",
    "MATERIAL_SALES",
    "PNL_LINES",
    "MissingColumnsError",
    "SourcePaths",
    "Sources",
    "read_company_codes",
    "read_growth_lines",
    "read_material_sales",
    "read_pnl_lines",
    "require_columns",
]
