"""Filling missing volume, price and currency effects in growth records.

A growth record bridges prior-period to current-period net sales:

    net_sales_cp = net_sales_pp + volume + price + fx
    price        = net price + consumer price + customer price

Missing values are filled so that both identities keep holding, in this order:

1. ``price_parts``: a missing price effect is the sum of its three parts.
2. ``bridge``: one missing effect (or one missing net sales figure) is what
   the bridge leaves; this is exact.
3. ``allocated``: with several effects missing, the bridge residual is split
   between them in proportion to their size in related records (same
   company, sub-brand, year and currency; else same company, year and
   currency; else all records; else equally). The last share takes the
   rounding, so the bridge still balances to the cent.
4. ``group_rate``: when the bridge is open (a net sales figure is missing),
   each missing effect is the related records' effect-to-net-sales rate times
   prior-period net sales, and the missing net sales figure is then derived. If
   only current-period sales are known, prior ones follow from them first:
   (current - known effects) / (1 + rates of the missing effects). With neither
   figure, related records' averages stand in (``group_average``).
5. Missing price parts are solved or allocated from the price effect the same way.

Related-record statistics are partial aggregates per group, joined only to the
records that need them; every record is kept and tagged with what was filled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

AMOUNT_TYPE = T.DecimalType(18, 4)
AMOUNT_SQL = "DECIMAL(18,4)"
EFFECTS = ("mbsgavol", "mbsgaasp", "mbsgafx")
PRICE_PARTS = ("mbnspi", "mbconspi", "mbcusspi")
CP, PP = "mbns_cp", "mbns_pp"
NARROW_GROUP = ("comp_code", "zsubbr", "calyear", "currency")
WIDE_GROUP = ("comp_code", "calyear", "currency")


def _group_stats(df: DataFrame, group: tuple[str, ...], tag: str) -> DataFrame:
    """Per related group: absolute sizes of effects and parts, and effect-to-net-sales rates."""
    aggs = [F.sum(F.abs(F.col(c))).cast("double").alias(f"{tag}_abs_{c}") for c in EFFECTS + PRICE_PARTS]
    for e in EFFECTS:
        both = F.col(e).isNotNull() & F.col(PP).isNotNull()
        # weighted by sales, so returns count with their sign; never beyond the sales or effects it comes from
        signed = F.sum(F.when(both, F.col(e) * F.signum(F.col(PP).cast("double")).cast("int"))).cast("double")
        size = F.greatest(*[F.sum(F.when(both, F.abs(F.col(c)))).cast("double") for c in (PP, e)])
        aggs.append(F.try_divide(signed, size).alias(f"{tag}_rate_{e}"))
    aggs += [F.avg(c).cast("double").alias(f"{tag}_avg_{c}") for c in (*EFFECTS, PP)]
    stats = df.groupBy(*group).agg(*aggs) if group else df.agg(*aggs)
    return stats.select(*[F.col(c).alias(f"__{tag}_{c}") for c in group], *[c for c in stats.columns if c not in group])


def _attach(df: DataFrame, stats: DataFrame, group: tuple[str, ...], tag: str) -> DataFrame:
    cond = None
    for c in group:
        e = F.col(c).eqNullSafe(F.col(f"__{tag}_{c}"))
        cond = e if cond is None else cond & e
    return df.join(stats, cond, "left").drop(*[f"__{tag}_{c}" for c in group])


def _num(value) -> str:
    return "CAST(NULL AS DOUBLE)" if value is None else f"CAST({float(value)!r} AS DOUBLE)"


def _known_sum(cols) -> str:
    return " + ".join(f"coalesce({c}, CAST(0 AS {AMOUNT_SQL}))" for c in cols)


def _n_null(cols) -> str:
    return " + ".join(f"CAST({c} IS NULL AS INT)" for c in cols)


def _allocation_steps(members: tuple[str, ...], total: str, weight_sets: list[dict[str, str]], tag: str) -> list[str]:
    """SQL projections that split ``total`` over the NULL ``members``.

    Shares follow the first weight set with weight on the missing members,
    else equal shares; every missing member but the last gets its rounded
    portion and the last takes the remainder, so the parts add up exactly.
    """
    masses = []
    for k, ws in enumerate(weight_sets):
        terms = " + ".join(f"CASE WHEN {m} IS NULL THEN coalesce({ws[m]}, 0D) ELSE 0D END" for m in members)
        masses.append(f"{terms} AS {tag}_mass{k}")
    shares = []
    for m in members:
        whens = " ".join(
            f"WHEN {tag}_mass{k} > 0 THEN coalesce({ws[m]}, 0D) / {tag}_mass{k}" for k, ws in enumerate(weight_sets)
        )
        shares.append(f"CASE {whens} ELSE 1D / nullif({_n_null(members)}, 0) END AS {tag}_share_{m}")
    portions = [f"CAST(CAST({total} AS DOUBLE) * {tag}_share_{m} AS {AMOUNT_SQL}) AS {tag}_portion_{m}" for m in members]
    allocs = []
    for i, m in enumerate(members):
        later = " OR ".join(f"{x} IS NULL" for x in members[i + 1:]) or "FALSE"
        earlier = "".join(
            f" - CASE WHEN {x} IS NULL THEN {tag}_portion_{x} ELSE CAST(0 AS {AMOUNT_SQL}) END" for x in members[:i]
        )
        allocs.append(
            f"CASE WHEN {m} IS NULL THEN CAST(CASE WHEN {later} THEN {tag}_portion_{m} ELSE {total}{earlier} END"
            f" AS {AMOUNT_SQL}) END AS {tag}_alloc_{m}"
        )
    return [", ".join(masses), ", ".join(shares), ", ".join(portions), ", ".join(allocs)]


def _chain(steps: list[tuple[str, str]]) -> str:
    """A CTE chain: each (select list, purpose) step selects from the previous one."""
    ctes, prev = [], "{rows}"
    for i, (select, _) in enumerate(steps):
        ctes.append(f"s{i} AS (SELECT {select} FROM {prev})")
        prev = f"s{i}"
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {prev}"


def impute_growth_effects(growth_lines: DataFrame) -> DataFrame:
    """Every growth record with missing effects filled; adds ``imputed`` and ``imputation_method``."""
    amounts = list(EFFECTS + PRICE_PARTS + (CP, PP))
    any_missing = F.lit(False)
    for c in amounts:
        any_missing = any_missing | F.col(c).isNull()

    complete = growth_lines.where(~any_missing).select(
        "*", F.array().cast("array<string>").alias("imputed"), F.lit(None).cast("string").alias("imputation_method")
    )
    gaps = growth_lines.where(any_missing)
    narrow = _group_stats(growth_lines, NARROW_GROUP, "n")
    wide = _group_stats(growth_lines, WIDE_GROUP, "w")
    everyone = _group_stats(growth_lines, (), "a").collect()[0].asDict()  # one row of fixed width
    rows = _attach(_attach(gaps, narrow, NARROW_GROUP, "n"), wide, WIDE_GROUP, "w")

    def weights(cols):
        return [
            {c: f"n_abs_{c}" for c in cols},
            {c: f"w_abs_{c}" for c in cols},
            {c: _num(everyone[f"a_abs_{c}"]) for c in cols},
        ]

    carried = rows.columns + [f"was_null_{a}" for a in amounts]

    def keep(*drop: str) -> str:
        """The record, statistics and arrival flags, without ``drop``."""
        return ", ".join(c for c in carried if c not in drop)

    flags = ", ".join(f"{c} IS NULL AS was_null_{c}" for c in amounts)
    parts_known = " AND ".join(f"NOT was_null_{p}" for p in PRICE_PARTS)
    effect_rate = {
        e: f"coalesce(n_rate_{e}, w_rate_{e}, {_num(everyone[f'a_rate_{e}'])}, 0D)" for e in EFFECTS
    }
    average = {
        c: f"coalesce(n_avg_{c}, w_avg_{c}, {_num(everyone[f'a_avg_{c}'])}, 0D)" for c in (*EFFECTS, PP)
    }
    missing_rates = " + ".join(f"CASE WHEN {e} IS NULL THEN {effect_rate[e]} ELSE 0D END" for e in EFFECTS)
    # sales are never taken to have shrunk to less than a tenth, which would blow up the prior period's
    prior = f"CAST({CP} - ({_known_sum(EFFECTS)}) AS DOUBLE) / greatest(1D + {missing_rates}, 0.1D)"
    steps: list[tuple[str, str]] = [
        (f"*, {flags}", "flags"),
        # 1. price effect from its parts
        (
            f"{keep('mbsgaasp')}, CASE WHEN was_null_mbsgaasp AND {parts_known} "
            f"THEN CAST({_known_sum(PRICE_PARTS)} AS {AMOUNT_SQL}) ELSE mbsgaasp END AS mbsgaasp, "
            f"was_null_mbsgaasp AND {parts_known} AS from_parts",
            "price",
        ),
        # 2-4. the bridge: residual and counts
        (
            f"*, {_n_null(EFFECTS)} AS n_eff, ({CP} IS NULL OR {PP} IS NULL) AS open_bridge, "
            f"{CP} - {PP} - ({_known_sum(EFFECTS)}) AS residual, "
            f"coalesce(CAST({PP} AS DOUBLE), {prior}, CAST({CP} AS DOUBLE)) AS base",
            "bridge",
        ),
    ]
    steps += [(f"*, {sel}", "alloc") for sel in _allocation_steps(EFFECTS, "residual", weights(EFFECTS), "e")]
    filled = ", ".join(
        f"CASE WHEN {e} IS NOT NULL THEN {e} WHEN NOT open_bridge THEN "
        f"CASE WHEN n_eff = 1 THEN CAST(residual AS {AMOUNT_SQL}) ELSE e_alloc_{e} END "
        f"ELSE CAST(coalesce({effect_rate[e]} * base, {average[e]}) AS {AMOUNT_SQL}) END AS new_{e}"
        for e in EFFECTS
    )
    method = (
        "CASE WHEN from_parts THEN 'price_parts' "
        "WHEN n_eff = 1 AND NOT open_bridge THEN 'bridge' "
        "WHEN n_eff >= 2 AND NOT open_bridge THEN 'allocated' "
        "WHEN base IS NULL THEN 'group_average' "
        "WHEN n_eff >= 1 AND open_bridge THEN 'group_rate' END"
    )
    steps.append((f"*, {filled}, {method} AS method", "effects"))
    effects = ", ".join(f"new_{e} AS {e}" for e in EFFECTS)
    steps.append((f"{keep(*EFFECTS)}, {effects}, method, base", "replace"))
    estimated = f"CASE WHEN base IS NULL THEN CAST({average[PP]} AS {AMOUNT_SQL}) ELSE {PP} END AS {PP}"
    steps.append((f"{keep(PP)}, method, base, {estimated}", "prior_sales"))
    all_effects = " AND ".join(f"{e} IS NOT NULL" for e in EFFECTS)
    effect_sum = " + ".join(EFFECTS)
    steps.append(
        (
            f"{keep(CP, PP)}, method, "
            f"CASE WHEN {CP} IS NULL AND {PP} IS NOT NULL AND {all_effects} "
            f"THEN CAST({PP} + {effect_sum} AS {AMOUNT_SQL}) ELSE {CP} END AS {CP}, "
            f"CASE WHEN {PP} IS NULL AND {CP} IS NOT NULL AND {all_effects} "
            f"THEN CAST({CP} - ({effect_sum}) AS {AMOUNT_SQL}) ELSE {PP} END AS {PP}",
            "net_sales",
        )
    )
    steps.append(
        (
            f"*, coalesce(method, CASE WHEN (was_null_{CP} OR was_null_{PP}) AND {CP} IS NOT NULL "
            f"AND {PP} IS NOT NULL THEN 'bridge' END) AS method2, "
            f"mbsgaasp - ({_known_sum(PRICE_PARTS)}) AS part_residual, {_n_null(PRICE_PARTS)} AS n_parts",
            "parts",
        )
    )
    steps += [(f"*, {sel}", "palloc") for sel in _allocation_steps(PRICE_PARTS, "part_residual", weights(PRICE_PARTS), "p")]
    parts = ", ".join(
        f"CASE WHEN {p} IS NOT NULL THEN {p} WHEN mbsgaasp IS NOT NULL THEN "
        f"CASE WHEN n_parts = 1 THEN CAST(part_residual AS {AMOUNT_SQL}) ELSE p_alloc_{p} END END AS new_{p}"
        for p in PRICE_PARTS
    )
    steps.append((f"*, {parts}", "part_values"))
    imputed = ", ".join(f"CASE WHEN was_null_{c} AND new_{c} IS NOT NULL THEN '{c}' END" for c in amounts)
    final_cols = []
    for c in growth_lines.columns:
        final_cols.append(f"new_{c} AS {c}" if c in PRICE_PARTS else c)
    renamed = ", ".join(f"{c} AS new_{c}" for c in EFFECTS + (CP, PP))
    steps.append((f"*, {renamed}", "names"))
    steps.append(
        (
            f"{', '.join(final_cols)}, filter(array({imputed}), x -> x IS NOT NULL) AS imputed, "
            f"coalesce(method2, CASE WHEN n_parts >= 1 AND mbsgaasp IS NOT NULL THEN 'price_parts' END) "
            f"AS imputation_method",
            "final",
        )
    )
    repaired = rows.sparkSession.sql(_chain(steps), rows=rows)
    return complete.unionByName(repaired)


def growth_effect_imputation(growth_lines: DataFrame) -> DataFrame:
    """Growth records with missing effects filled consistently with the net sales bridge."""
    return impute_growth_effects(growth_lines)
