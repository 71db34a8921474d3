"""The streaming refresh equals a full build over all files; the intake counts each record once."""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter
from decimal import Decimal

from pyspark.sql import functions as F

from finmart import schema as S
from finmart.plans.mart import mart_rows
from finmart.sources import SourcePaths, Sources
from finmart.sources.load import read_table
from finmart.streaming import monthly_totals, start_intake_stream, start_refresh_stream
from finmart.streaming.intake import take_in
from tests.builders import make_pnl
from tests.conftest import data_root

CUTOFF = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
DATA = S.MART_DIMENSIONS + S.MART_MEASURES


def _rows(df):
    return Counter(tuple(r) for r in df.select(*[F.col(f"`{c}`") for c in DATA]).collect())


def test_stream_refresh_matches_full_build(spark, scratch_dir):
    folder = os.path.join(data_root(), "sf0.001")
    original = SourcePaths.in_folder(folder)
    landing = SourcePaths(
        pnl_lines=os.path.join(scratch_dir, "pnl_lines"),
        growth_lines=os.path.join(scratch_dir, "growth_lines"),
        material_sales=original.material_sales,
        company_codes=original.company_codes,
    )
    pnl = spark.read.parquet(original.pnl_lines)
    growth = spark.read.parquet(original.growth_lines)
    pnl.where(F.col("load_time") < F.lit(CUTOFF)).write.parquet(landing.pnl_lines)
    growth.where(F.col("load_ts") < F.lit(CUTOFF)).write.parquet(landing.growth_lines)
    target = os.path.join(scratch_dir, "mart")
    checkpoint = os.path.join(scratch_dir, "stream-checkpoint")

    start_refresh_stream(spark, landing, target, checkpoint).awaitTermination(300)
    first = read_table(spark, target)
    assert _rows(first) == _rows(mart_rows(Sources.read(spark, landing)))

    pnl.where(F.col("load_time") >= F.lit(CUTOFF)).write.mode("append").parquet(landing.pnl_lines)
    growth.where(F.col("load_ts") >= F.lit(CUTOFF)).write.mode("append").parquet(landing.growth_lines)
    start_refresh_stream(spark, landing, target, checkpoint).awaitTermination(300)
    final = read_table(spark, target)
    assert _rows(final) == _rows(mart_rows(Sources.from_folder(spark, folder)))
    tags = {r[0] for r in final.select("BUILD_SOURCE").distinct().collect()}
    assert S.BUILD_INCREMENTAL in tags


def test_intake_counts_each_record_once_in_any_order_and_after_a_restart(spark, scratch_dir):
    known = {"company_code": "C1", "net_sales": 10}
    lines = [
        {**known, "record_id": 1},
        {**known, "record_id": 2, "currency": None},
        {**known, "record_id": 3, "version": "E11"},
        {**known, "record_id": 4, "currency_flag": "LC", "currency": "EUR"},
        {**known, "record_id": 5, "calendar_month_year": "202302", "net_sales": None},
        {**known, "record_id": 6, "net_sales": 2.5},
    ]
    order = [[0, 1, 2, 0], [3, 4, 1], [0, 5, 4, 2]]
    expected = {("C1", "202301", 3, 1, 1, 4, Decimal("12.5000")), ("C1", "202302", 1, 0, 0, 1, Decimal("0.0000"))}
    for name, batches in (("forward", order), ("backward", order[::-1])):
        landing, target, checkpoint = (f"{scratch_dir}/{name}/{part}" for part in ("landing", "tables", "checkpoint"))
        for batch in batches:  # the stream stops and starts again between the files
            make_pnl(spark, [lines[k] for k in batch]).coalesce(1).write.mode("append").parquet(landing)
            start_intake_stream(spark, landing, target, checkpoint).awaitTermination(300)
        assert {tuple(r) for r in monthly_totals(spark, target).collect()} == expected
        ids = {o: sorted(r[0] for r in spark.read.parquet(f"{target}/records/outcome={o}").select("record_id").collect())
               for o in ("reported", "excluded", "quarantined")}
        assert ids == {"reported": [1, 4, 5, 6], "excluded": [3], "quarantined": [2]}

        # a batch that runs again after a failure changes nothing
        take_in(make_pnl(spark, [lines[k] for k in batches[1]]), 1, target)
        assert {tuple(r) for r in monthly_totals(spark, target).collect()} == expected
        assert spark.read.parquet(f"{target}/records").count() == len(lines)


def test_intake_of_an_empty_table(spark, scratch_dir):
    make_pnl(spark, []).write.parquet(f"{scratch_dir}/landing")
    start_intake_stream(spark, f"{scratch_dir}/landing", f"{scratch_dir}/tables", f"{scratch_dir}/checkpoint").awaitTermination(300)
    assert monthly_totals(spark, f"{scratch_dir}/tables").count() == 0
