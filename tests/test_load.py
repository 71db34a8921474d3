"""Full load, delete-then-insert, schema sync and refresh of the stored table."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections import Counter

from pyspark.sql import functions as F
from pyspark.sql import types as T

from finmart import schema as S
from finmart.plans.mart import finance_mart, mart_rows
from finmart.sources import Sources, load
from finmart.sources.load import Groups, group_key, load_delete_insert, load_full, read_table
from tests.compare import spark_rows
from tests.conftest import data_root

CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DATA = [c for c in S.MART_DIMENSIONS + S.MART_MEASURES]


def _keyed(spark, rows, extra=("v",), types=None):
    types = types or {}
    fields = [T.StructField(k, T.StringType()) for k in S.LOAD_KEY]
    fields += [T.StructField(c, types.get(c, T.StringType())) for c in extra]
    return spark.createDataFrame(rows, T.StructType(fields))


def _key(period="202301", null_profit_center=True):
    return [period, "GC", "010", "Actual", "C1", None if null_profit_center else "PC1", None, "SB1", None,
            "M1", "V1", "H1", "H2", "H3", "H4", "H5"]


def test_full_then_same_batch_null_safe_and_plain(spark, scratch_dir):
    batch = _keyed(spark, [_key() + ["a"], _key("202302") + ["b"]])
    safe, plain = os.path.join(scratch_dir, "safe"), os.path.join(scratch_dir, "plain")
    for target, null_safe in ((safe, True), (plain, False)):
        load_full(batch, target)
        load_delete_insert(spark, batch, target, null_safe_keys=null_safe)
    assert read_table(spark, safe).count() == 2
    assert read_table(spark, plain).count() == 4


def test_key_group_replaced_whole(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    load_full(_keyed(spark, [_key() + [v] for v in ("x", "y", "z")]), target)
    load_delete_insert(spark, _keyed(spark, [_key() + [v] for v in ("p", "q")]), target)
    assert sorted(r["v"] for r in read_table(spark, target).collect()) == ["p", "q"]


def test_absent_key_stays(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    load_full(_keyed(spark, [_key() + ["old"], _key("202302") + ["other"]]), target)
    load_delete_insert(spark, _keyed(spark, [_key() + ["new"]]), target)
    assert sorted(r["v"] for r in read_table(spark, target).collect()) == ["new", "other"]


def test_schema_sync(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    old = _keyed(spark, [_key("202302") + ["y1", 1]], extra=("y", "z"), types={"z": T.IntegerType()})
    load_full(old, target)
    new = _keyed(spark, [_key() + [5, "x1"]], extra=("z", "x"), types={"z": T.LongType()})
    load_delete_insert(spark, new, target)
    out = read_table(spark, target)
    assert "y" not in out.columns and dict(out.dtypes)["z"] == "bigint"
    kept = out.where(F.col("CALYEARMONTH") == "202302").collect()[0]
    assert kept["x"] is None and kept["z"] == 1


def test_partition_keeps_period_text(spark, scratch_dir):
    target = os.path.join(scratch_dir, "t")
    load_full(_keyed(spark, [_key("011995") + ["a"], _key("") + ["b"], _key(None) + ["c"]]), target)
    got = sorted(("~" if r["CALYEARMONTH"] is None else r["CALYEARMONTH"]) for r in read_table(spark, target).collect())
    assert got == ["", "011995", "~"]


def _data_rows(df):
    return Counter(tuple(r) for r in df.select(*[F.col(f"`{c}`") for c in DATA]).collect())


def test_mart_total_law(spark):
    sources = Sources.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    mart = finance_mart(sources, ingestion_time=dt.datetime(2024, 1, 1))
    pnl_rows = mart.where(F.col("CURRENCY_FLAG").isNotNull()).count()
    from finmart.plans.pnl import pnl_summary
    from finmart.plans.growth import growth_summary
    assert pnl_rows == pnl_summary(sources.pnl_lines).count()
    assert mart.count() - pnl_rows == growth_summary(sources.growth_lines, sources.company_codes,
                                                     sources.material_sales).count()
    nulls = mart.select([F.sum(F.col(f"`{m}`").isNull().cast("int")) for m in S.MART_MEASURES]).collect()[0]
    assert all(v == 0 for v in nulls)


def test_validation_table_keeps_growth_rows(spark, scratch_dir):
    from finmart.plans.audits import growth_line_issues, validate_growth_lines

    sources = Sources.from_folder(spark, os.path.join(data_root(), "odd"))
    target = os.path.join(scratch_dir, "issues")
    passed = validate_growth_lines(sources.growth_lines, sources.company_codes, target)
    assert passed.count() == sources.growth_lines.count()
    stored = Counter(tuple(r) for r in spark.read.parquet(target).collect())
    expected = Counter(tuple(r) for r in growth_line_issues(sources.growth_lines, sources.company_codes).collect())
    assert stored == expected and len(stored) > 0


def test_replaced_groups_are_found_where_rows_lie(spark):
    rows = spark.range(2000).select(*[F.when(F.col("id") % 3 != i % 3, F.concat(F.lit("v"), "id")).alias(k) for i, k in enumerate(S.LOAD_KEY)], "id")
    named = rows.where("id % 7 = 0").select(F.lit("p1").alias("mart_period"), group_key().alias("group_key"))
    former = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = Groups.named(named).flag(rows, group_key())
        assert [r.id for r in found.where("named").orderBy("id").collect()] == list(range(0, 2000, 7))
        plan = found._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", former)
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_stored_rows_are_told_apart_without_copies(spark, scratch_dir):
    rows = spark.range(2000).select(*[F.when(F.col("id") % 3 != i % 3, F.concat(F.lit("v"), "id")).alias(k) for i, k in enumerate(S.LOAD_KEY)], "id")
    target = os.path.join(scratch_dir, "table")
    load_full(rows.where("id < 1000 OR id >= 1990"), target)
    stored = read_table(spark, target)
    for named in (rows.where("id % 7 = 0"), rows.where("id < 0")):
        groups = Groups.named(named.select(F.lit("p1").alias("mart_period"), group_key().alias("group_key")))
        found = stored.where(groups.holds(group_key()))
        assert spark_rows(found) == spark_rows(stored.join(named.select("id"), "id", "left_semi").select(*stored.columns))
        plan = found._jdf.queryExecution().executedPlan().toString().split("Subquery")[0]
        assert "Join" not in plan and "Project" not in plan and "Exchange" not in plan


def test_named_table_moves_only_keys(spark, monkeypatch):
    stored_keys, real = [], load.staged

    def recorded(frame, purpose):
        stored_keys.append(len(frame.columns))
        return real(frame, purpose)

    monkeypatch.setattr(load, "staged", recorded)
    name, columns = f"named_{uuid.uuid4().hex}", "CALYEARMONTH string, COMP_CODE string, old string, amount int"
    former = [("202001", "A", "x", 1), ("202002", "A", "x", 2), ("202002", None, "x", 3), ("202002", "B", "x", 4), (None, "A", "x", 5), (None, "B", "x", 6)]
    load.save_named_table(spark.createDataFrame(former, columns), name)
    batch = [("202002", "A", 20, "n"), ("202002", None, 30, "n"), ("202002", None, 30, "n"), (None, "A", 50, "n")]
    load.replace_in_named_table(
        spark.createDataFrame(batch, "CALYEARMONTH string, COMP_CODE string, amount int, new string"), name, ["CALYEARMONTH", "COMP_CODE"]
    )
    stayed = [("202001", "A", 1, None), ("202002", "B", 4, None), (None, "B", 6, None)]
    assert sorted(map(tuple, spark.table(name).collect()), key=str) == sorted(batch + stayed, key=str)
    assert stored_keys == [2]
