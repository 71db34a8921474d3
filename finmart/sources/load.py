"""Sinks for the reporting table: full load, schema sync and delete-then-insert.

The table is plain Parquet, partitioned by a text copy of the period
(``mart_period``, 'p' + CALYEARMONTH, or 'none' for a NULL period) so that a
period such as '011995' or '' survives partition discovery; the real
``CALYEARMONTH`` stays in the data files.

Delete-then-insert on Parquet, which has no ``DELETE``:

1. Write the batch to a staging folder. This computes it once and fixes its
   timestamp, and a lost executor only recomputes its own tasks.
2. Read only the target partitions of the periods the batch touches; the
   period is part of the key, so no other partition can hold a matching row.
3. Anti-join those rows with the batch's distinct keys (NULL equal to NULL by
   default), add the batch, and stage the result. The key set is fact-sized,
   so it is joined, never collected or broadcast by force.
4. Publish the staged partitions with dynamic partition overwrite.
5. When the batch schema differs from the table's, every partition is
   rewritten with the new schema so that files never disagree.

Publishing is not atomic across partitions: assume one writer per table and
rerun a failed refresh (the staged result is kept until publishing succeeds).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart import schema as S
from finmart.functions import null_safe_key_match, sql
from finmart.schema import qcol
from finmart.session import new_work_path, staged

PARTITION_COLUMN = "mart_period"


def mart_schema() -> T.StructType:
    """Schema of the reporting table (161 columns)."""
    fields = [T.StructField(c, T.StringType(), True) for c in S.MART_DIMENSIONS]
    fields += [T.StructField(c, S.MEASURE_TYPE, True) for c in S.MART_MEASURES]
    fields += [T.StructField("INGESTION_TIME", T.TimestampType(), True), T.StructField("BUILD_SOURCE", T.StringType(), True)]
    return T.StructType(fields)


def partition_value(period: Column) -> Column:
    """Partition text of a period: 'p' + value, or 'none' for NULL; never NULL, so a write adds no step of its own."""
    return F.coalesce(F.concat(F.lit("p"), period), F.lit("none"))


def with_partition(df: DataFrame, period_column: str = "CALYEARMONTH") -> DataFrame:
    """Add the partition helper and rebalance by it before writing.

    The rebalance hint lets AQE gather each period into few tasks (few files
    per period) while splitting any period larger than the advisory partition
    size, so one busy month does not land in a single task.
    """
    return df.withColumn(PARTITION_COLUMN, partition_value(qcol(period_column))).hint("rebalance", PARTITION_COLUMN)


def read_table(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored table without its partition helper, or None when there is none yet.

    The helper is never read, as dropping it would copy every wide row once more.
    """
    return _read_stored(spark, target, recursiveFileLookup=True)


def _read_partitioned(spark: SparkSession, target: str) -> DataFrame | None:
    """The stored table with its partition helper, or None when there is none yet."""
    return _read_stored(spark, target)


def _read_stored(spark: SparkSession, target: str, **options: bool) -> DataFrame | None:
    """The stored table; None only if its path does not exist, any other error is raised."""
    try:
        return spark.read.options(**options).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a staging folder this module created in the same run."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    fs.delete(hpath, True)


def load_full(batch: DataFrame, target: str, period_column: str = "CALYEARMONTH", gathered: bool = False) -> None:
    """Create or replace the whole table from ``batch``.

    ``gathered`` says that the batch is read from files of one period each, so its rows can stay where they are.
    """
    if gathered:
        rows = batch.withColumn(PARTITION_COLUMN, partition_value(qcol(period_column)))
        with periods_side_by_side(batch.sparkSession):
            rows.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(target)
    else:
        with_partition(batch, period_column).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(target)


@contextmanager
def periods_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Let a task write several periods at once, so that wide rows need not be sorted (and spilled) first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    former = spark.conf.get(name)
    spark.conf.set(name, "100")
    try:
        yield
    finally:
        spark.conf.set(name, former)


def sync_schema(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Make ``df`` follow ``schema``: add missing columns as NULL, drop extra ones, cast types."""
    have = {f.name: f for f in df.schema.fields}
    exprs = []
    for field in schema.fields:
        type_sql = field.dataType.simpleString()
        if field.name in have and have[field.name].dataType == field.dataType:
            exprs.append(sql.quote(field.name))
        elif field.name in have:
            exprs.append(sql.aliased(f"CAST({sql.quote(field.name)} AS {type_sql})", field.name))
        else:
            exprs.append(sql.aliased(f"CAST(NULL AS {type_sql})", field.name))
    return df.sparkSession.sql("SELECT " + ", ".join(exprs) + " FROM {table}", table=df)


def _same_schema(a: T.StructType, b: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in a.fields] == [(f.name, f.dataType) for f in b.fields]


def load_delete_insert(
    spark: SparkSession,
    batch: DataFrame,
    target: str,
    keys: list[str] | None = None,
    null_safe_keys: bool = True,
    period_column: str = "CALYEARMONTH",
) -> None:
    """Replace every key group of ``batch`` in the table and keep all other rows.

    Rows of the table whose key equals a batch key are deleted and every batch
    row is inserted; a key group is replaced whole, so a batch must carry
    complete groups. With ``null_safe_keys=False`` a NULL key column never
    matches, so rows with such keys are appended again on every refresh.
    A missing table is created from the batch.
    """
    keys = keys or S.LOAD_KEY
    current = _read_partitioned(spark, target)
    if current is None:
        load_full(batch, target, period_column)
        return

    stage_batch = new_work_path(spark, "batch")
    with_partition(batch, period_column).write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(stage_batch)
    incoming = spark.read.parquet(stage_batch)
    batch_schema = incoming.drop(PARTITION_COLUMN).schema
    current_schema = current.drop(PARTITION_COLUMN).schema
    schema_changed = not _same_schema(batch_schema, current_schema)

    # Without the period in the key, a matching row may lie in any partition.
    rewrite_all = schema_changed or period_column not in keys
    if rewrite_all:
        existing = current
    else:
        # Periods are a calendar, not a fact-sized set: a few hundred values at most.
        periods = [r[0] for r in incoming.select(PARTITION_COLUMN).distinct().collect()]
        existing = current.where(F.col(PARTITION_COLUMN).isin(periods))

    batch_keys = incoming.select(*[qcol(k).alias(f"__key_{i}") for i, k in enumerate(keys)]).distinct()
    cond = null_safe_key_match(
        [existing[f"`{k}`"] for k in keys],
        [batch_keys[f"__key_{i}"] for i in range(len(keys))],
        null_safe=null_safe_keys,
    )
    kept = existing.join(batch_keys, cond, "left_anti")
    kept = sync_schema(kept.drop(PARTITION_COLUMN), batch_schema)
    merged = with_partition(kept, period_column).unionByName(incoming)

    stage_result = new_work_path(spark, "merged")
    merged.write.mode("overwrite").partitionBy(PARTITION_COLUMN).parquet(stage_result)
    result = spark.read.parquet(stage_result)
    writer = result.write.partitionBy(PARTITION_COLUMN)
    if rewrite_all:
        writer.mode("overwrite").parquet(target)
    else:
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    _remove_own_folder(spark, stage_batch)
    _remove_own_folder(spark, stage_result)


KEYS, PAGE = 2**26, 2**15


def key_hash(columns: list[str], currency_flag: str) -> str:
    """A number below ``KEYS`` for a load key; NULL is a value like any other.

    It is odd for keys without a currency flag, so that growth rows never share one with P&L rows.
    """
    return f"(2 * pmod(xxhash64({', '.join(columns)}), {KEYS // 2}) + IF({currency_flag} IS NULL, 1, 0))"


def group_key() -> Column:
    """Hash of a stored row's load key."""
    return F.expr(key_hash([sql.quote(k) for k in S.LOAD_KEY], "`CURRENCY_FLAG`"))


@dataclass(frozen=True)
class Groups:
    """Groups to replace: their periods, and one bit for each possible hash of a key.

    The bits take 8 MB at most, however many groups there are, so wide rows are told apart where they
    lie. Groups that share a hash with a named one are replaced with it.
    """

    periods: list[str]
    bits: DataFrame

    @classmethod
    def named(cls, groups: DataFrame) -> Groups:
        """From a stored frame of (``mart_period``, ``group_key``)."""
        pages = groups.groupBy(F.expr(f"group_key DIV {PAGE}").alias("page"))
        bits = pages.agg(F.expr(f"bitmap_construct_agg(group_key % {PAGE})").alias("bits"))
        return cls([r[0] for r in groups.select(PARTITION_COLUMN).distinct().collect()], staged(bits, "group-bits"))

    def holds(self, key: Column) -> Column:
        """Whether a row's group is one of these, by the hash of its key.

        For wide rows: the bits come as one value, where the join of :meth:`flag` copies each row several times.
        """
        empty = self.bits.sparkSession.range(KEYS // PAGE).select(F.col("id").alias("page"), F.lit(b"").alias("bits"))
        pages = self.bits.unionByName(empty).groupBy("page").agg(F.max("bits").alias("bits"))
        in_order = pages.agg(F.expr("transform(array_sort(collect_list(struct(page, bits))), p -> p.bits)")).scalar()
        place = key % PAGE
        byte = F.substring(F.get(in_order, F.floor(key / PAGE).cast("int")), F.floor(place / 8).cast("int") + 1, F.lit(1))
        bit = F.pow(F.lit(2), place % 8).cast("int")
        return F.coalesce(F.conv(F.hex(byte), 16, 10).cast("int").bitwiseAND(bit) > 0, F.lit(False))

    def flag(self, rows: DataFrame, key: Column) -> DataFrame:
        """Adds ``named``: whether a row's group is one of these, by the hash of its key."""
        byte = f"CAST(conv(hex(substr(bits, CAST(group_key % {PAGE} DIV 8 AS INT) + 1, 1)), 16, 10) AS INT)"
        keyed = rows.withColumn("group_key", key).withColumn("page", F.expr(f"group_key DIV {PAGE}"))
        found = keyed.join(F.broadcast(self.bits), "page", "left")
        named = F.expr(f"coalesce(shiftright({byte}, CAST(group_key % 8 AS INT)) & 1 = 1, false)")
        return found.withColumn("named", named).drop("group_key", "page", "bits")


def replace_groups(spark: SparkSession, batch: DataFrame, target: str, groups: Groups) -> tuple[DataFrame, DataFrame]:
    """Replace the rows of some load-key groups by ``batch``; returns the rows taken out and put in.

    A group without rows in the batch disappears. The batch must hold all rows of all groups that
    share a named hash.
    """
    added = staged(batch, "added")
    current = _read_partitioned(spark, target).where(F.col(PARTITION_COLUMN).isin(groups.periods)).drop(PARTITION_COLUMN)
    named = groups.holds(group_key())
    replaced = staged(current.where(named), "replaced")
    _write_periods(current.where(~named), added, target, groups.periods)
    return replaced, added


def replace_growth_rows(spark: SparkSession, batch: DataFrame, target: str) -> None:
    """Replace all rows without a currency flag by ``batch``, which must hold no others."""
    current = _read_partitioned(spark, target)
    periods = [r[0] for r in current.select(PARTITION_COLUMN).distinct().collect()]
    _write_periods(current.where("CURRENCY_FLAG IS NOT NULL").drop(PARTITION_COLUMN), staged(batch, "added"), target, periods)


def _write_periods(kept: DataFrame, added: DataFrame, target: str, periods: list[str]) -> None:
    """Write ``periods`` of the table anew from the stored rows that stay and the added ones.

    Each period is written once: Spark reads its old files to the end before it puts the new ones in
    their place. Kept rows come from files of one period each and are not moved between tasks.
    """
    spark, period = kept.sparkSession, partition_value(qcol("CALYEARMONTH"))
    left = kept.select(period).union(added.select(period)).distinct()
    emptied = set(periods).difference(r[0] for r in left.collect())
    rows = kept.withColumn(PARTITION_COLUMN, period).unionByName(with_partition(added))
    with periods_side_by_side(spark):
        writer = rows.write.partitionBy(PARTITION_COLUMN)
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(target)
    for name in sorted(emptied):  # a dynamic overwrite leaves partitions alone that get no row
        spark.createDataFrame([], added.schema).write.mode("overwrite").parquet(f"{target}/{PARTITION_COLUMN}={name}")


def save_named_table(rows: DataFrame, name: str) -> None:
    """Create or replace the table `name`; its files go to a new folder, so `rows` may read the old ones.

    The new table is complete under a second name before any name changes. With the columns that the
    table has, its place is then moved to the new files in one step; otherwise the names are swapped.
    A run that breaks off between the two renames leaves the former table as `<name>_former`, and the
    next call (or :func:`restore_named_table`) gives it its name back.
    """
    restore_named_table(rows.sparkSession, name)
    path = new_work_path(rows.sparkSession, name.split(".")[-1])
    rows.write.parquet(path)
    _publish(rows, name, path)


def _publish(rows: DataFrame, name: str, path: str) -> None:
    """Let the table `name` be the files under `path`, which have the columns of `rows`."""
    spark, former = rows.sparkSession, f"{name}_former"
    exists = spark.catalog.tableExists(name)
    if exists and _same_schema(spark.table(name).schema, rows.schema):
        spark.sql(f"ALTER TABLE {name} SET LOCATION {sql.literal(path)}")
        spark.catalog.refreshTable(name)
        return
    following = f"{name}_next"
    spark.sql(f"DROP TABLE IF EXISTS {following}")
    spark.catalog.createTable(following, path=path, source="parquet", schema=rows.schema)
    if exists:
        spark.sql(f"ALTER TABLE {name} RENAME TO {former}")
    spark.sql(f"ALTER TABLE {following} RENAME TO {name}")
    spark.sql(f"DROP TABLE IF EXISTS {former}")


def restore_named_table(spark: SparkSession, name: str) -> None:
    """Finish or undo a replacement that broke off, so that `name` is a complete table again."""
    former = f"{name}_former"
    if spark.catalog.tableExists(former):
        if spark.catalog.tableExists(name):
            spark.sql(f"DROP TABLE {former}")
        else:
            spark.sql(f"ALTER TABLE {former} RENAME TO {name}")


def replace_in_named_table(batch: DataFrame, name: str, keys: list[str] | None = None) -> None:
    """Delete-then-insert on a table of the catalog, which then has the batch's columns.

    Stored rows whose key is in the batch (NULL equal to NULL) give way to the batch; all others
    stay, with NULL in columns that are new and without those that are gone. The batch is written
    once, into the new table's folder. Keys are compared first, and only in the batch's periods, so
    whole rows need not be moved where few of a period's rows stay.
    """
    spark, keys = batch.sparkSession, keys or S.LOAD_KEY
    restore_named_table(spark, name)
    path = new_work_path(spark, name.split(".")[-1])
    batch.write.parquet(path)
    rows, stored = spark.read.schema(batch.schema).parquet(path), spark.table(name)
    touched = F.lit(True)
    if "CALYEARMONTH" in keys:  # a calendar: a few hundred values at most
        periods = [r[0] for r in rows.select(partition_value(qcol("CALYEARMONTH"))).distinct().collect()]
        touched = partition_value(qcol("CALYEARMONTH")).isin(periods)
    names = [f"__key_{i}" for i in range(len(keys))]
    new, held = (f.select(*[qcol(k).alias(n) for k, n in zip(keys, names)]).distinct() for f in (rows, stored.where(touched)))
    left = staged(held.join(new, null_safe_key_match([held[n] for n in names], [new[n] for n in names]), "left_anti"), "keys")
    inside = stored.where(touched)
    inside = inside.join(left, null_safe_key_match([inside[f"`{k}`"] for k in keys], [left[n] for n in names]), "left_semi")
    sync_schema(stored.where(~touched).unionByName(inside), rows.schema).write.mode("append").parquet(path)
    _publish(rows, name, path)


def write_validation_table(issues: DataFrame, target: str, mode: str = "append") -> None:
    """Store validation issues (for example growth line issues) as Parquet."""
    issues.write.mode(mode).parquet(target)
