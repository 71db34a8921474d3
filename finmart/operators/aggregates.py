"""Grouped sums of the two facts.

Growth is a plain grouped sum, so Spark runs a partial (map-side) hash aggregate
before the shuffle. P&L groups are almost as many as lines, and a line takes half
the room of its partial sums: lines are moved first and summed where they meet.
Measures are widened to ``decimal(38,4)`` once, at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from finmart import schema as S
from finmart.functions import sql


def pnl_dimension_sql() -> list[str]:
    """The 48 P&L grouping expressions as SQL, recoded and named for the report."""
    out = []
    for name, src in S.PNL_DIMENSIONS:
        expr = sql.quote(src)
        if name == "VERSION":
            expr = sql.decode_version(expr)
        elif name in S.PNL_SENTINEL_DIMENSIONS:
            expr = sql.blank_to_sentinel(expr)
        out.append(sql.aliased(expr, name))
    return out


def pnl_measure_sql() -> list[str]:
    """The 96 P&L measures as SQL: zero-filled sums, plus commercial investment."""
    out = []
    for name, src in S.PNL_MEASURES:
        expr = sql.commercial_investment() if src is None else sql.sum_or_zero(sql.quote(src))
        out.append(sql.aliased(sql.as_measure(expr), name))
    return out


def gather_pnl_groups(lines: DataFrame) -> DataFrame:
    """Lines of one P&L group in one task, so that sums over the 48 dimensions move nothing more.

    Recoded dimensions do not count, as several of their values may fall into one group. The number of
    tasks is left to Spark: each prepares sums of over 90 columns first, which takes longer than a small share of lines.
    """
    recoded = ("VERSION", *S.PNL_SENTINEL_DIMENSIONS)
    return lines.repartition(*[src for name, src in S.PNL_DIMENSIONS if name not in recoded])


def agg_pnl_wide(filtered_lines: DataFrame) -> DataFrame:
    """Sum filtered P&L lines over 48 dimensions into 96 measures (144 columns).

    One SQL statement over the DataFrame, equal to ``groupBy(*dims).agg(*sums)``.
    """
    select = ",\n  ".join(pnl_dimension_sql() + pnl_measure_sql())
    return filtered_lines.sparkSession.sql(f"SELECT {select}\nFROM {{lines}}\nGROUP BY ALL", lines=gather_pnl_groups(filtered_lines))


def growth_split_sql() -> dict[str, str]:
    """Per-row conditional amounts of the growth summary, as SQL.

    Volume is split out for acquisitions and disposals (exact cluster match);
    the disposal price effect adds its three parts first, so one NULL part
    voids the row.
    """
    acq = f"{sql.quote('mbcluster')} = {sql.literal(S.CLUSTER_ACQUISITION)}"
    dis = f"{sql.quote('mbcluster')} = {sql.literal(S.CLUSTER_DISPOSITION)}"
    parts = " + ".join(sql.quote(c) for c in ("mbnspi", "mbconspi", "mbcusspi"))
    return {
        "VOL_ACQ": f"CASE WHEN {acq} THEN `mbsgavol` END",
        "VOL_DIS": f"CASE WHEN {dis} THEN `mbsgavol` END",
        "SPI_DISPOSITION": f"CASE WHEN {dis} THEN {parts} END",
        "FX_DISPOSITION": f"CASE WHEN {dis} THEN `mbsgafx` END",
    }


def agg_growth(growth_lines: DataFrame) -> DataFrame:
    """Sum growth effects over 17 raw dimensions; sums may be NULL (30 columns).

    One SQL statement over the DataFrame, equal to ``groupBy(*dims).agg(*sums)``.
    """
    splits = growth_split_sql()
    dims = [sql.aliased(sql.null_string() if src is None else sql.quote(src), out) for out, src in S.GROWTH_GROUP_DIMENSIONS]
    sums = [
        sql.aliased(f"sum({splits[out] if src is None else sql.quote(src)})", out) for out, src in S.GROWTH_MEASURES
    ]
    select = ",\n  ".join(dims + sums)
    return growth_lines.sparkSession.sql(f"SELECT {select}\nFROM {{lines}}\nGROUP BY ALL", lines=growth_lines)
