"""The reporting table kept current from a log of sums.

Every load appends to the log what it added to each group of the table, at the grain of the sources
and without any text of the masters. All measures are sums, so a group's present values are the sum
of its entries, its values of any past load are the sum up to that load, and lines of earlier loads are
never read again for their amounts.

Lines can also leave a source. Each entry therefore carries the number of its lines and the sum of
their hashes. A narrow scan compares both per period with the source; only where they differ is the
period read in full, and the difference is logged, group by group, as a correction.

A refresh of the stored table replaces the groups that have new entries and those whose company or
product texts changed since the last refresh, and no others.

Layout under the log's folder: ``pnl`` and ``growth`` (entries, by load and period), ``material`` and
``company`` (the masters of each refresh; written last, they mark it as done). Every step overwrites its
own load only, so a refresh that was interrupted is simply run again. One refresh runs at a time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart import schema as S
from finmart.functions import sql
from finmart.operators import pad_growth_branch, pad_pnl_branch, pnl_reporting_filter, union_all_facts
from finmart.operators.aggregates import gather_pnl_groups, growth_split_sql, pnl_dimension_sql, pnl_measure_sql
from finmart.operators.lookups import count_matches
from finmart.operators.union import add_audit_columns
from finmart.plans.growth import label_growth_groups
from finmart.schema import qcol
from finmart.session import staged
from finmart.sources import Sources
from finmart.sources.load import (
    KEYS,
    PARTITION_COLUMN,
    Groups,
    key_hash,
    load_full,
    partition_value,
    periods_side_by_side,
    read_table,
    replace_groups,
    with_partition,
)

LOAD = "load"
STAMP = "t%Y%m%d%H%M%S%f"


@dataclass(frozen=True)
class Branch:
    """One fact of the reporting table: where its lines come from and what its entries hold."""

    name: str
    record_id: str
    load_time: str
    period: str
    dimensions: tuple[str, ...]
    measures: tuple[str, ...]

    def lines(self, sources: Sources) -> DataFrame:
        """The source lines that reach the reporting table."""
        return pnl_reporting_filter(sources.pnl_lines) if self.name == "pnl" else sources.growth_lines

    def schema(self) -> T.StructType:
        fields = [T.StructField(d, T.StringType()) for d in self.dimensions]
        fields += [T.StructField(m, S.MEASURE_TYPE) for m in self.measures]
        fields += [T.StructField("lines", T.LongType()), T.StructField("marks", T.DecimalType(38, 0))]
        return T.StructType(fields + [T.StructField(LOAD, T.StringType()), T.StructField(PARTITION_COLUMN, T.StringType())])

    def group_key(self) -> str:
        """Hash of the load key of the rows that a group becomes; groups with one hash are replaced together."""
        version = sql.decode_version("`VERSION`") if self.name == "growth" else "`VERSION`"
        own = {d: version if d == "VERSION" else sql.quote(d) for d in self.dimensions}
        return key_hash([own.get(k, sql.null_string()) for k in S.LOAD_KEY], own.get("CURRENCY_FLAG", sql.null_string()))

    def entry_key(self, of_lines: bool) -> str:
        """Hash of an entry's group, from the entry or from a source line; recoded dimensions do not count."""
        sources = S.PNL_DIMENSIONS if self.name == "pnl" else S.GROWTH_GROUP_DIMENSIONS
        recoded = ("VERSION", *S.PNL_SENTINEL_DIMENSIONS) if self.name == "pnl" else ()
        columns = [sql.quote(src if of_lines else name) for name, src in sources if src is not None and name not in recoded]
        return f"pmod(xxhash64({', '.join(columns)}), {KEYS})"


PNL = Branch(
    "pnl", S.PNL_RECORD_ID, S.PNL_LOAD_TIME, "calendar_month_year",
    tuple(d for d, _ in S.PNL_DIMENSIONS), tuple(m for m, _ in S.PNL_MEASURES),
)
GROWTH = Branch(
    "growth", S.GROWTH_RECORD_ID, S.GROWTH_LOAD_TIME, "calmonth",
    tuple(d for d, _ in S.GROWTH_GROUP_DIMENSIONS), tuple(S.GROWTH_MEASURE_NAMES),
)
BRANCHES = (PNL, GROWTH)


def _sum_lines(branch: Branch, lines: DataFrame, *more: str) -> DataFrame:
    """What lines add to each group; ``more`` are further grouping expressions."""
    if branch.name == "pnl":
        lines = gather_pnl_groups(lines)
        columns = pnl_dimension_sql() + pnl_measure_sql()
    else:
        splits = growth_split_sql()
        columns = [sql.aliased(sql.null_string() if src is None else sql.quote(src), out) for out, src in S.GROWTH_GROUP_DIMENSIONS]
        columns += [
            sql.aliased(sql.as_measure(sql.sum_or_zero(splits[out] if src is None else sql.quote(src))), out)
            for out, src in S.GROWTH_MEASURES
        ]
    columns += ["count(*) AS lines", f"sum({_mark(branch)}) AS marks", *more]
    return lines.sparkSession.sql(f"SELECT {', '.join(columns)} FROM {{lines}} GROUP BY ALL", lines=lines)


def _mark(branch: Branch) -> str:
    return f"CAST(xxhash64({sql.quote(branch.record_id)}, {sql.quote(branch.load_time)}) AS DECIMAL(38,0))"


def _sum_entries(branch: Branch, entries: DataFrame, having: str) -> DataFrame:
    """Each group's sum over its entries, which are moved first: most groups have one or two, so sums before the move save nothing."""
    entries = entries.repartition(*map(qcol, branch.dimensions))
    dims = ", ".join(map(sql.quote, branch.dimensions))
    sums = ", ".join(sql.aliased(sql.as_measure(f"sum({sql.quote(m)})"), m) for m in branch.measures)
    statement = f"""SELECT {dims}, {sums}, sum(lines) AS lines, CAST(sum(marks) AS DECIMAL(38,0)) AS marks
    FROM {{entries}} GROUP BY {dims} HAVING {having}"""
    return entries.sparkSession.sql(statement, entries=entries)


def read_entries(spark: SparkSession, log: str, branch: Branch) -> DataFrame:
    """All entries of a branch; none when nothing was logged yet."""
    return _read(spark, f"{log}/{branch.name}", branch.schema())


def _read(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _in_periods(column: Column, periods: list[str]) -> Column:
    """Source lines of the named partitions, as a condition that reaches the scan."""
    found = column.isin([p[1:] for p in periods if p != "none"])
    return found | column.isNull() if "none" in periods else found


def changed_periods(branch: Branch, known_lines: DataFrame, entries: DataFrame) -> list[str]:
    """Periods where the source's lines of earlier loads are not those that the log holds.

    Reads only the record id, the load time and the period of the source (and the columns of the
    reporting filter). A calendar has a few hundred periods at most.
    """
    now = known_lines.select(
        partition_value(F.col(branch.period)).alias(PARTITION_COLUMN), F.lit(1).alias("lines"), F.expr(_mark(branch)).alias("marks")
    )
    sides = [frame.groupBy(PARTITION_COLUMN).agg(F.sum("lines").alias("lines"), F.sum("marks").alias("marks")) for frame in (now, entries)]
    both = sides[0].unionByName(sides[1].withColumns({"lines": -F.col("lines"), "marks": -F.col("marks")}))
    differ = both.groupBy(PARTITION_COLUMN).agg(F.sum("lines").alias("lines"), F.sum("marks").alias("marks"))
    return [r[0] for r in differ.where("lines <> 0 OR marks <> 0").select(PARTITION_COLUMN).collect()]


def changed_entries(branch: Branch, known_lines: DataFrame, entries: DataFrame) -> Groups:
    """Groups whose lines of earlier loads are not those that the log holds; reads no amounts."""
    now = known_lines.selectExpr(
        f"{branch.entry_key(of_lines=True)} AS group_key", f"{sql.aliased(branch.period, 'period')}", "1 AS lines", f"{_mark(branch)} AS marks"
    ).withColumn(PARTITION_COLUMN, partition_value(F.col("period"))).drop("period")
    then = entries.selectExpr(f"{branch.entry_key(of_lines=False)} AS group_key", "-lines AS lines", "-marks AS marks", PARTITION_COLUMN)
    sums = now.unionByName(then).groupBy(PARTITION_COLUMN, "group_key").agg(F.sum("lines").alias("lines"), F.sum("marks").alias("marks"))
    return Groups.named(staged(sums.where("lines <> 0 OR marks <> 0").select(PARTITION_COLUMN, "group_key"), "changed-entries"))


def log_load(spark: SparkSession, sources: Sources, log: str, as_of: dt.datetime) -> str:
    """Log what the sources hold that was loaded before ``as_of`` and the log does not; returns the load's name.

    A line counts as known by its record id and load time: one whose amounts are corrected must get a
    new load time. Lines without a load time belong to every load.
    """
    stamp = as_of.astimezone(dt.timezone.utc).strftime(STAMP)
    for branch in BRANCHES:
        entries = read_entries(spark, log, branch).where(F.col(LOAD) < stamp)
        lines = branch.lines(sources).where(F.coalesce(F.col(branch.load_time) < F.lit(as_of), F.lit(True)))
        last = entries.agg(F.max(LOAD)).first()[0]
        if last is None:
            added = _sum_lines(branch, lines)
        else:
            since = dt.datetime.strptime(last, STAMP).replace(tzinfo=dt.timezone.utc)
            new = F.coalesce(F.col(branch.load_time) >= F.lit(since), F.lit(False))
            periods = changed_periods(branch, lines.where(~new), entries)
            if periods:
                reread = F.coalesce(_in_periods(F.col(branch.period), periods), F.lit(False))
                logged = entries.where(F.col(PARTITION_COLUMN).isin(periods))
                changed = changed_entries(branch, lines.where(~new & reread), logged)
                flagged = changed.flag(lines, F.expr(branch.entry_key(of_lines=True)))
                present = _sum_lines(branch, flagged.where(new | (reread & F.col("named"))))
                logged = changed.flag(logged, F.expr(branch.entry_key(of_lines=False))).where("named")
                minus = [f"-{sql.quote(c)} AS {sql.quote(c)}" for c in (*branch.measures, "lines", "marks")]
                logged = logged.selectExpr(*map(sql.quote, branch.dimensions), *minus)
                added = _sum_entries(branch, present.unionByName(logged), "sum(lines) <> 0 OR sum(marks) <> 0")
            else:
                added = _sum_lines(branch, lines.where(new))
        with periods_side_by_side(spark):
            with_partition(added).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(f"{log}/{branch.name}/{LOAD}={stamp}")
    return stamp


def log_months(sources: Sources, log: str) -> None:
    """Start a log with one load for each month's end (UTC), from all lines in a single pass.

    Its entries are those that a refresh at every month's end would have logged.
    """
    for branch in BRANCHES:
        end = f"date_trunc('MONTH', {branch.load_time}) + INTERVAL 1 MONTH"
        stamp = f"concat('t', date_format({end}, 'yyyyMMddHHmmssSSSSSS')) AS {LOAD}"
        entries = _sum_lines(branch, branch.lines(sources).where(F.col(branch.load_time).isNotNull()), stamp)
        with_partition(entries).write.mode("overwrite").partitionBy(LOAD, PARTITION_COLUMN).parquet(f"{log}/{branch.name}")


def _row_changes(branch: Branch, entries: DataFrame) -> DataFrame:
    """Per load, the reporting rows that an entry takes away and puts in their place.

    A row is told by two hashes of all that the table shows of it (128 bits), so whole rows need not be
    moved to compare them: (load, first, second, n, matches).
    """
    shown = [sql.quote(d) for d in S.MART_DIMENSIONS if d in branch.dimensions and d != "CATEGORY_DESC"]
    if branch.name == "growth":
        shown[shown.index("`VERSION`")] = sql.decode_version("`VERSION`")
    after = ", ".join(f"sum({sql.quote(m)}) OVER w AS after_{i}" for i, m in enumerate(branch.measures))

    def row(n: int, lines: str, amounts: list[str]) -> str:
        columns = ", ".join(shown + amounts)
        return f"named_struct('first', xxhash64({columns}), 'second', xxhash64('row', {columns}), 'n', IF({lines} > 0, {n}, 0))"

    own = list(enumerate(branch.measures))
    rows = f"""array({row(-1, "lines_after - lines", [sql.as_measure(f"after_{i} - {sql.quote(m)}") for i, m in own])},
      {row(1, "lines_after", [sql.as_measure(f"after_{i}") for i, _ in own])})"""
    dims = ", ".join(map(sql.quote, branch.dimensions))
    statement = f"""
    SELECT {LOAD}, matches, inline({rows}) FROM (
      SELECT *, {after}, sum(lines) OVER w AS lines_after FROM {{entries}} WINDOW w AS (PARTITION BY {dims} ORDER BY {LOAD}))"""
    return entries.sparkSession.sql(statement, entries=entries)


def load_history(spark: SparkSession, log: str, company_codes: DataFrame, material_sales: DataFrame) -> DataFrame:
    """How each load changed the reporting table, labelled with the given masters.

    Per ``load``: rows added and removed (a row whose sums change counts as both; equal rows cancel
    out one by one), and what net sales gained. Running totals give the table's rows and net sales.
    """
    parts = []
    for branch, total in ((PNL, "NET_SALES"), (GROWTH, "NET_SALES_CP")):
        entries = read_entries(spark, log, branch)
        entries = count_matches(entries, company_codes, material_sales) if branch is GROWTH else entries.withColumn("matches", F.lit(1))
        rows = _row_changes(branch, entries).groupBy(LOAD, "first", "second").agg((F.sum("n") * F.first("matches")).alias("n"))
        parts.append(rows.groupBy(LOAD).agg(F.expr("sum(greatest(n, 0)) AS rows_added"), F.expr("sum(greatest(-n, 0)) AS rows_removed")))
        parts.append(entries.groupBy(LOAD).agg(F.sum(F.col(total) * F.col("matches")).alias(total.lower())))
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.groupBy(LOAD).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in ("rows_added", "rows_removed")],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(S.MEASURE_TYPE).alias(c) for c in ("net_sales", "net_sales_cp")],
    )


def month_end_history(spark: SparkSession, sources: Sources, log: str) -> DataFrame:
    """The reporting table at every month's end: its rows and net sales, and how much the month changed.

    Builds the log, from which :func:`mart_rows_from_log` gives the whole table of any of the months.
    """
    log_months(sources, log)
    changes = load_history(spark, log, sources.company_codes, sources.material_sales)
    changes = changes.withColumn("month", F.add_months(F.to_date(F.substring(LOAD, 2, 6), "yyyyMM"), -1)).drop(LOAD)
    times = sources.pnl_lines.select(F.col(S.PNL_LOAD_TIME).alias("at")).union(sources.growth_lines.select(S.GROWTH_LOAD_TIME))
    months = times.agg(F.expr("sequence(trunc(min(at), 'MM'), trunc(max(at), 'MM'), INTERVAL 1 MONTH) AS months"))
    # a calendar: a few hundred rows at most
    return months.select(F.explode("months").alias("month")).join(changes, "month", "left").selectExpr(
        "date_format(month, 'yyyyMM') AS LOAD_MONTH",
        "CAST(sum(coalesce(rows_added - rows_removed, 0)) OVER (ORDER BY month) AS BIGINT) AS mart_rows",
        "coalesce(rows_added, 0) AS rows_added",
        "coalesce(rows_removed, 0) AS rows_removed",
        *[f"{sql.as_measure(f'sum(coalesce({c}, 0)) OVER (ORDER BY month)')} AS {c}" for c in ("net_sales", "net_sales_cp")],
    )


def _is_one_load(entries: DataFrame) -> bool:
    return entries.agg(F.coalesce(F.min(LOAD) == F.max(LOAD), F.lit(True))).first()[0]


def mart_rows_from_log(
    spark: SparkSession, log: str, company_codes: DataFrame, material_sales: DataFrame, load: str | None = None, groups: Groups | None = None
) -> DataFrame:
    """The 159 data columns of the reporting table as they stood after ``load`` (default: the last one).

    ``groups`` limits the rows to some load-key groups and their periods.
    """
    found = {}
    for branch in BRANCHES:
        entries = read_entries(spark, log, branch)
        if load is not None:
            entries = entries.where(F.col(LOAD) <= load)
        if groups is not None:
            entries = entries.where(F.col(PARTITION_COLUMN).isin(groups.periods))
            entries = entries.where(groups.holds(F.expr(branch.group_key())))
        if groups is None and _is_one_load(entries):  # then each group has one entry
            entries = entries.where("lines <> 0").drop(LOAD, PARTITION_COLUMN)
        else:
            entries = _sum_entries(branch, entries, "sum(lines) <> 0")
        found[branch.name] = entries.drop("lines", "marks")
    growth = label_growth_groups(found["growth"], company_codes, material_sales)
    return union_all_facts(pad_pnl_branch(found["pnl"]), pad_growth_branch(growth))


def changed_codes(old: Sources, new: Sources) -> DataFrame:
    """Codes whose master rows differ between two snapshots: (dimension, code).

    Rows are compared as the labels use them: company rows as they are, product texts as distinct pairs.
    """

    def pairs(sources: Sources, sign: int) -> DataFrame:
        company = sources.company_codes
        rows = company.select(F.lit("COMP_CODE").alias("dimension"), F.col("comp_code").alias("code"), F.xxhash64(F.struct(*sorted(company.columns))).alias("row"))
        for _, code, text, dimension, _ in S.PRODUCT_LEVELS:
            level = sources.material_sales.select(F.lit(dimension).alias("dimension"), F.col(code).alias("code"), F.xxhash64(text).alias("row"))
            rows = rows.unionByName(level.distinct())
        return rows.withColumn("n", F.lit(sign))

    both = pairs(old, -1).unionByName(pairs(new, 1))
    return both.groupBy("dimension", "code", "row").agg(F.sum("n").alias("n")).where("n <> 0").select("dimension", "code").distinct()


def groups_to_refresh(spark: SparkSession, log: str, since: str, old: Sources, new: Sources) -> DataFrame:
    """Load-key groups with entries after the load ``since`` or with changed texts: (mart_period, group_key)."""
    key = [F.col(PARTITION_COLUMN), F.expr(PNL.group_key()).alias("group_key")]
    groups = read_entries(spark, log, PNL).where(F.col(LOAD) > since).select(*key)
    growth = read_entries(spark, log, GROWTH)
    key[1] = F.expr(GROWTH.group_key()).alias("group_key")
    groups = groups.unionByName(growth.where(F.col(LOAD) > since).select(*key))
    codes = staged(changed_codes(old, new), "changed-codes")
    for dimension in ("COMP_CODE", *(level[3] for level in S.PRODUCT_LEVELS)):
        own = codes.where(F.col("dimension") == dimension).select(F.col("code").alias(dimension))
        groups = groups.unionByName(growth.join(own, dimension, "left_semi").select(*key))
    return groups.distinct()


BRANCH_NAME = "IF(CURRENCY_FLAG IS NULL, 'GROWTH', 'PNL')"
CHANGE_COUNTS = ("rows_before", "rows_after", "rows_removed", "rows_added")
CHANGE_TOTALS = {"net_sales_after": "NET_SALES", "net_sales_cp_after": "NET_SALES_CP"}


def _count_rows(mart: DataFrame, side: str) -> DataFrame:
    """Rows of the table per branch and period, and after a refresh their net sales."""
    sums = [F.sum(column).alias(name) for name, column in CHANGE_TOTALS.items()] if side == "after" else []
    grouped = mart.groupBy(F.expr(BRANCH_NAME).alias("branch"), "CALYEARMONTH")
    return grouped.agg(F.count("*").alias(f"rows_{side}"), *sums)


def _moved_rows(replaced: DataFrame, added: DataFrame) -> DataFrame:
    """Rows that only one side has, per branch and period; equal rows cancel out one by one.

    A row is told by two hashes of all its data (128 bits), in which NULL differs from every text.
    """
    data = ", ".join([f"coalesce({sql.quote(d)}, '\\u0000')" for d in S.MART_DIMENSIONS] + [sql.quote(m) for m in S.MART_MEASURES])
    row = f"{BRANCH_NAME} AS branch, CALYEARMONTH, xxhash64({data}) AS first, xxhash64('row', {data}) AS second"
    statement = f"""
    SELECT branch, CALYEARMONTH, sum(greatest(-n, 0)) AS rows_removed, sum(greatest(n, 0)) AS rows_added
    FROM (SELECT branch, CALYEARMONTH, first, second, sum(n) AS n
          FROM (SELECT {row}, -1 AS n FROM {{replaced}} UNION ALL SELECT {row}, 1 AS n FROM {{added}})
          GROUP BY branch, CALYEARMONTH, first, second)
    WHERE n <> 0 GROUP BY branch, CALYEARMONTH"""
    return replaced.sparkSession.sql(statement, replaced=replaced, added=added)


def sync_mart(spark: SparkSession, sources: Sources, log: str, target: str, as_of: dt.datetime) -> DataFrame:
    """Bring the stored reporting table in line with its sources and masters; returns what moved.

    Afterwards the table equals a full build over the lines loaded before ``as_of``. Rows of untouched
    groups keep their audit columns. The result has a row per branch ('PNL' or 'GROWTH') and
    CALYEARMONTH: rows before and after, rows that only the table before or after has (as multisets,
    without the audit columns), and net sales after.
    """
    stamp = log_load(spark, sources, log, as_of)
    masters = {"material": sources.material_sales, "company": sources.company_codes}
    seen = {
        name: _read(spark, f"{log}/{name}", T.StructType([*frame.schema.fields, T.StructField(LOAD, T.StringType())])).where(F.col(LOAD) < stamp)
        for name, frame in masters.items()
    }
    last = seen["company"].agg(F.max(LOAD)).first()[0]
    stored = read_table(spark, target)
    if last is None or stored is None:
        rows = mart_rows_from_log(spark, log, sources.company_codes, sources.material_sales, stamp)
        one_load = all(_is_one_load(read_entries(spark, log, b).where(F.col(LOAD) <= stamp)) for b in BRANCHES)
        load_full(add_audit_columns(rows), target, gathered=one_load)
        changes = None if stored is None else staged(_count_rows(stored, "before"), "counts")
    else:
        before = {name: frame.where(F.col(LOAD) == last).drop(LOAD) for name, frame in seen.items()}
        old = sources.replace(company_codes=before["company"], material_sales=before["material"])
        groups = Groups.named(staged(groups_to_refresh(spark, log, last, old, sources), "groups"))
        rows = mart_rows_from_log(spark, log, sources.company_codes, sources.material_sales, stamp, groups)
        counts = staged(_count_rows(stored, "before"), "counts")
        replaced, added = replace_groups(spark, add_audit_columns(rows, incremental=True), target, groups)
        changes = counts.unionByName(_moved_rows(replaced, added), allowMissingColumns=True)
    for name, frame in masters.items():
        frame.write.mode("overwrite").parquet(f"{log}/{name}/{LOAD}={stamp}")
    after = _count_rows(read_table(spark, target), "after")
    parts = after if changes is None else after.unionByName(changes, allowMissingColumns=True)
    missing = {c: F.lit(None).cast("long") for c in CHANGE_COUNTS if c not in parts.columns}
    return parts.withColumns(missing).groupBy("branch", "CALYEARMONTH").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in CHANGE_COUNTS],
        *[F.coalesce(F.sum(c), F.lit(0)).cast(S.MEASURE_TYPE).alias(c) for c in CHANGE_TOTALS],
    )
