"""The model's rules as Spark SQL expression text, for the wide stages.

The wide stages (48 grouping columns and 96 sums, 159-column padding) are run
as one ``spark.sql`` statement over a DataFrame parameter: one call across the
Python-JVM bridge instead of one per column, with the same Catalyst plan as
the equivalent DataFrame calls. Each function here states the same rule as its
namesake in :mod:`finmart.functions.expressions`; the tests check both forms
on the same odd values.
"""

from __future__ import annotations

from finmart import schema as S

MEASURE_SQL_TYPE = f"DECIMAL({S.MEASURE_TYPE.precision},{S.MEASURE_TYPE.scale})"


def quote(name: str) -> str:
    """A backtick-quoted identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """A quoted SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def decode_version(expr: str) -> str:
    whens = " ".join(f"WHEN {expr} = {literal(code)} THEN {literal(label)}" for code, label in S.VERSION_LABELS.items())
    return f"CASE {whens} ELSE {expr} END"


def blank_to_sentinel(expr: str) -> str:
    return f"CASE WHEN {expr} = '' THEN 'NULL' ELSE {expr} END"


def category_or_other(expr: str) -> str:
    missing = ", ".join(literal(c) for c in S.CATEGORY_MISSING_CODES)
    return f"CASE WHEN {expr} IS NULL OR {expr} IN ({missing}) THEN {literal(S.CATEGORY_OTHER)} ELSE {expr} END"


def zero_if_null(expr: str) -> str:
    return f"coalesce({expr}, CAST(0 AS {MEASURE_SQL_TYPE}))"


def as_measure(expr: str) -> str:
    return f"CAST({expr} AS {MEASURE_SQL_TYPE})"


def sum_or_zero(expr: str) -> str:
    return zero_if_null(f"sum({expr})")


def commercial_investment() -> str:
    return " + ".join(sum_or_zero(quote(p)) for p in S.COMMERCIAL_INVESTMENT_PARTS)


def null_string() -> str:
    return "CAST(NULL AS STRING)"


def zero_measure() -> str:
    return f"CAST(0 AS {MEASURE_SQL_TYPE})"


def aliased(expr: str, name: str) -> str:
    return f"{expr} AS {quote(name)}"
