"""Independent SQL statements of what the queries return.

Each ``<query>.sql`` file beside the plan modules states one query's result in
plain SQL (DuckDB dialect) over the source tables registered as views under
their own names. The test suite runs them with DuckDB and compares the
results with the Spark jobs. A file may include another one with
``{{name}}``, which is replaced by that file's statement.
"""

from __future__ import annotations

import re
from pathlib import Path

SQL_FOLDER = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{\s*([a-z_]+)\s*\}\}")


def load_sql(name: str) -> str:
    """The statement for ``name`` with includes expanded."""
    text = (SQL_FOLDER / f"{name}.sql").read_text()
    return _INCLUDE.sub(lambda m: load_sql(m.group(1)), text)


def sql_names() -> list[str]:
    """Names of every query with an SQL statement."""
    return sorted(p.stem for p in SQL_FOLDER.glob("*.sql") if not p.stem.startswith("_"))
