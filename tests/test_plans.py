"""Physical plans: pruned scans, pushed filters, broadcast masters, no Python in the hot path."""

from __future__ import annotations

import os

import pytest

from finmart import queries
from tests.conftest import data_root

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas")


def executed_plan(df) -> str:
    # Show scan metadata (pushed filters, read schema) in full rather than cut at 100 characters.
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def scan_lines(plan: str, table: str) -> list[str]:
    return [line for line in plan.splitlines() if "FileScan parquet" in line and f"{table}.parquet" in line]


@pytest.fixture(scope="module")
def folder():
    return os.path.join(data_root(), "sf0.01")


def test_pnl_scan_is_pruned_and_filtered(spark, folder):
    plan = executed_plan(queries.pnl_summary(spark, folder))
    scans = scan_lines(plan, "pnl_lines")
    assert scans, plan
    for scan in scans:
        assert "posting_text" not in scan and "royalty_income" not in scan and "plant" not in scan
        assert "In(version" in scan and "In(multi_pack_flag" in scan and "In(inter_company_flag" in scan


def test_narrow_query_reads_few_columns(spark, folder):
    plan = executed_plan(queries.net_sales_by_month_scenario(spark, folder))
    for scan in scan_lines(plan, "pnl_lines"):
        schema = scan[scan.index("ReadSchema: struct<") :]
        assert schema.count(":") <= 14, schema


def test_growth_masters_are_broadcast_after_aggregation(spark, folder):
    plan = executed_plan(queries.growth_summary(spark, folder))
    assert plan.count("BroadcastHashJoin") == 5, plan
    assert "SortMergeJoin" not in plan
    for scan in scan_lines(plan, "company_codes"):
        assert "comp_code_desc" not in scan


@pytest.mark.parametrize(
    "name",
    ["finance_mart", "source_to_mart_totals", "growth_line_issues", "pnl_growth_reconciliation"],
)
def test_no_python_in_plans(spark, folder, name):
    plan = executed_plan(getattr(queries, name)(spark, folder))
    assert not any(node in plan for node in PYTHON_NODES)


def test_reconciliation_groups_instead_of_joining(spark, folder):
    plan = executed_plan(queries.pnl_growth_reconciliation(spark, folder))
    assert "Join" not in plan


def test_pnl_lines_move_once_and_before_they_are_summed(spark, folder):
    plan = queries.pnl_summary(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange ") == 1 and "Aggregate" not in plan[plan.index("Exchange ") :].split("\n\n")[0]
