"""The command line builds, refreshes and writes reports."""

from __future__ import annotations

import os
import uuid

import pytest

from finmart import schema as S
from finmart.cli import REPORTS, run
from finmart.sources import load
from finmart.sources.load import read_table
from tests.conftest import data_root


def test_build_refresh_and_report(spark, scratch_dir):
    sources = os.path.join(data_root(), "sf0.001")
    target = os.path.join(scratch_dir, "mart")
    assert run(spark, ["build", "--sources", sources, "--target", target]) == "full"
    n = read_table(spark, target).count()
    assert run(spark, ["refresh", "--sources", sources, "--target", target, "--since", "2024-01-01"]) == S.BUILD_INCREMENTAL
    assert read_table(spark, target).count() == n
    synced = os.path.join(scratch_dir, "synced")
    assert run(spark, ["sync", "--sources", sources, "--target", synced, "--log", synced + "-log"]) == "synced"
    assert read_table(spark, synced).count() == n
    out = os.path.join(scratch_dir, "report")
    assert run(spark, ["report", "growth_bridge", "--sources", sources, "--output", out]) == "growth_bridge"
    assert spark.read.parquet(out).count() > 0
    assert "finance_mart" in REPORTS and "customer_segments" in REPORTS


def test_names_of_the_catalog(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    for name in ("pnl_lines", "growth_lines", "material_sales", "company_codes"):
        path = os.path.join(folder, f"{name}.parquet")
        spark.sql(f"CREATE TABLE IF NOT EXISTS default.{name} USING parquet LOCATION '{path}'")
    sources, name = "table:default", f"mart_{os.path.basename(scratch_dir).replace('-', '_')}"
    assert run(spark, ["build", "--sources", sources, "--target", f"table:{name}"]) == S.BUILD_FULL
    n = spark.table(name).count()
    assert run(spark, ["refresh", "--sources", sources, "--target", f"table:{name}"]) == S.BUILD_INCREMENTAL
    assert spark.table(name).count() == n > 0
    with pytest.raises(SystemExit):
        run(spark, ["refresh", "--sources", sources, "--target", f"table:{name}", "--since", "2024-01-01"])


def test_interrupted_replacement_leaves_a_complete_table(spark, monkeypatch):
    name = f"numbers_{uuid.uuid4().hex}"
    load.save_named_table(spark.range(3), name)
    load.save_named_table(spark.table(name).where("id > 0"), name)  # same columns: the table only moves
    assert sorted(r.id for r in spark.table(name).collect()) == [1, 2]
    run_sql = type(spark).sql

    def failing(session, statement, *args, **kwargs):
        if "_next RENAME" in statement:
            raise RuntimeError("executor lost")
        return run_sql(session, statement, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", failing)
    with pytest.raises(RuntimeError):
        load.save_named_table(spark.range(9).selectExpr("id", "'new' AS more"), name)
    monkeypatch.undo()
    load.restore_named_table(spark, name)
    assert spark.table(name).columns == ["id"] and spark.table(name).count() == 2
    load.save_named_table(spark.range(9).selectExpr("id", "'new' AS more"), name)
    assert spark.table(name).columns == ["id", "more"] and not spark.catalog.tableExists(f"{name}_former")
