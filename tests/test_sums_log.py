"""The reporting table kept from a log of sums: successive loads, corrections, changed labels, history."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from finmart import schema as S
from finmart.plans import sums_log
from finmart.plans.mart import mart_rows
from finmart.sources import Sources
from finmart.sources.load import read_table
from tests.builders import make_company, make_growth, make_material, make_pnl
from tests.compare import diff, spark_rows

DATA = [f"`{c}`" for c in S.MART_DIMENSIONS + S.MART_MEASURES]


def day(month: int, year: int = 2023) -> dt.datetime:
    return dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)


@pytest.fixture
def small(spark):
    pnl = [
        {"load_time": day(1), "net_sales": 10},
        {"load_time": day(1), "net_sales": 5, "calendar_month_year": "202302"},
        {"load_time": day(3), "net_sales": -10},
        {"load_time": day(3), "net_sales": 7, "company_code": "C2"},
        {"load_time": day(1), "net_sales": 99, "version": "E11"},
    ]
    growth = [
        {"load_ts": day(1), "mbns_cp": 4, "comp_code": "C1"},
        {"load_ts": day(1), "mbns_cp": 6, "comp_code": "C2", "zsubbr": "SB2"},
        {"load_ts": day(3), "mbns_cp": None, "comp_code": "C1"},
        {"load_ts": day(3), "mbns_cp": 1, "comp_code": None, "calmonth": None},
    ]
    company = make_company(spark, [{"comp_code": "C1", "g_gdivrep_desc": "North"}, {"comp_code": "C2", "g_gdivrep_desc": "South"}])
    material = make_material(spark, [{"zsubbr": "SB1", "zsubbr_desc": "One"}, {"zsubbr": "SB2", "zsubbr_desc": "Two"}])
    return Sources(make_pnl(spark, pnl), make_growth(spark, growth), material, company)


def assert_in_line(spark, target: str, sources: Sources) -> None:
    stored, built = spark_rows(read_table(spark, target).select(*DATA)), spark_rows(mart_rows(sources).select(*DATA))
    assert stored == built, diff(stored, built)


def test_renamed_company_refreshes_its_own_groups(spark, scratch_dir, small):
    log, target = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "mart")
    sums_log.sync_mart(spark, small, log, target, day(6))
    renamed = small.replace(company_codes=make_company(spark, [{"comp_code": "C1", "g_gdivrep_desc": "Nord"}, {"comp_code": "C2", "g_gdivrep_desc": "South"}]))
    changes = sums_log.sync_mart(spark, renamed, log, target, day(7)).collect()
    assert_in_line(spark, target, renamed)
    fresh = read_table(spark, target).where("BUILD_SOURCE = 'incremental'").collect()
    assert fresh and {(r.COMP_CODE, r.CURRENCY_FLAG, r.DIVISION) for r in fresh} == {("C1", None, "Nord")}
    assert {(r.branch, r.CALYEARMONTH, r.rows_removed, r.rows_added) for r in changes if r.rows_added} == {("GROWTH", "202301", 1, 1)}


def test_lines_that_left_the_source_disappear(spark, scratch_dir, small):
    log, target = os.path.join(scratch_dir, "log"), os.path.join(scratch_dir, "mart")
    sums_log.sync_mart(spark, small, log, target, day(6))
    left = small.replace(pnl_lines=small.pnl_lines.where("record_id <> 1"), growth_lines=small.growth_lines.where("recordid <> 1"))
    known = [sums_log.PNL.lines(left), sums_log.GROWTH.lines(left)]
    found = [sums_log.changed_periods(b, lines, sums_log.read_entries(spark, log, b)) for b, lines in zip(sums_log.BRANCHES, known)]
    assert found == [["p202302"], ["p202301"]]
    for _ in range(2):  # an interrupted refresh is run again
        changes = sums_log.sync_mart(spark, left, log, target, day(7))
        assert_in_line(spark, target, left)
    assert {r.CALYEARMONTH for r in changes.collect()} == {"202301", None}
    sums_log.sync_mart(spark, small, log, target, day(8))  # the lines come back with their old load time
    assert_in_line(spark, target, small)
