"""Taking in P&L lines as they arrive.

A Structured Streaming query reads the files that land in the folder of ``pnl_lines``. Each
micro-batch adds to three tables under one folder, by outcome, and to a log of monthly sums:

    <target>/records/outcome=reported     the clean table: lines that the P&L summary reads
    <target>/records/outcome=quarantined  lines whose filter codes are missing
    <target>/records/outcome=excluded     lines that the reporting rules leave out
    <target>/totals                       per batch, what it changed for each company and month

A record counts once, however late its copies arrive. No state is kept in memory for that: new
lines are matched with the ids stored by earlier batches. Copies agree in every column, so only
row groups of the months at hand are read. Everything a batch writes bears its number, and it
never reads its own or later output; if it is run again after a failure, it writes the same rows
in the same place.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from finmart import schema as S
from finmart.functions import concat_currency_key
from finmart.schema import MEASURE_TYPE

REPORTED, EXCLUDED, QUARANTINED = "reported", "excluded", "quarantined"
FILTER_CODES = ["version", "multi_pack_flag", "inter_company_flag", "currency_flag", "currency"]
"""Columns that the reporting filter reads; a NULL in one of them would drop a line unnoticed."""
MONTH = "calendar_month_year"
_BATCH = "intake_batch"
_TOTALS = (
    "COMP_CODE string, CALYEARMONTH string, n_reported long, n_excluded long, n_quarantined long, "
    "n_surplus long, net_sales decimal(38,4)"
)


def line_outcome() -> Column:
    """What becomes of a P&L line: reported, excluded or quarantined."""
    missing = F.greatest(*[F.col(c).isNull() for c in FILTER_CODES])
    reported = (
        F.col("version").isin(*S.PNL_VERSIONS)
        & F.col("multi_pack_flag").isin(*S.MULTI_PACK_FLAGS)
        & F.col("inter_company_flag").isin(*S.INTER_COMPANY_FLAGS)
        & (concat_currency_key(F.col("currency_flag"), F.col("currency")) != S.DUPLICATE_CURRENCY_KEY)
    )
    return F.when(missing, QUARANTINED).when(reported, REPORTED).otherwise(EXCLUDED)


def take_in(batch: DataFrame, number: int, target: str) -> None:
    """Store the records of a batch that no earlier batch held, and what they change per month."""
    spark, records = batch.sparkSession, f"{target}/records"
    stored = spark.read.schema(batch.schema.add("outcome", "string").add(_BATCH, "long"))
    fresh = batch.dropDuplicates([S.PNL_RECORD_ID])
    if number > 0:
        months = [r[0] for r in batch.select(MONTH).distinct().collect()]  # a calendar: a few hundred at most
        known = stored.parquet(records).where((F.col(_BATCH) < number) & F.col(MONTH).isin(months))
        fresh = fresh.join(known.select(S.PNL_RECORD_ID), S.PNL_RECORD_ID, "left_anti")
    fresh = fresh.withColumns({"outcome": line_outcome(), _BATCH: F.lit(number).cast("long")})
    # sorted by month, so that later batches can skip row groups
    writer = fresh.sortWithinPartitions("outcome", _BATCH, MONTH).write.partitionBy("outcome", _BATCH)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(records)

    new = stored.parquet(records).where(F.col(_BATCH) == number)
    actual = (F.col("outcome") == REPORTED) & (F.col("version") == "") & (F.col("currency_flag") == "GC")
    new = new.select("company_code", MONTH, "outcome", F.when(actual, F.col("net_sales")).alias("net_sales"))
    arrived = batch.select("company_code", MONTH, F.lit("arrived").alias("outcome"), F.lit(None).cast(MEASURE_TYPE).alias("net_sales"))
    count = {o: F.count_if(F.col("outcome") == o) for o in (REPORTED, EXCLUDED, QUARANTINED, "arrived")}
    changes = arrived.union(new).groupBy(F.col("company_code").alias("COMP_CODE"), F.col(MONTH).alias("CALYEARMONTH")).agg(
        *[count[o].alias(f"n_{o}") for o in (REPORTED, EXCLUDED, QUARANTINED)],
        (2 * count["arrived"] - F.count("*")).alias("n_surplus"),
        F.coalesce(F.sum("net_sales"), F.lit(0)).cast(MEASURE_TYPE).alias("net_sales"),
    )
    changes.coalesce(1).write.mode("overwrite").parquet(f"{target}/totals/{_BATCH}={number}")


def start_intake_stream(
    spark: SparkSession,
    pnl_lines: str,
    target: str,
    checkpoint_location: str,
    files_per_batch: int | None = None,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start taking in the files of ``pnl_lines`` (a folder, a file or a pattern), each once.

    Without ``processing_time`` (for example '5 minutes') the query takes in what is there and
    stops. One stream per target; a restart needs the same checkpoint location. Lines must have a
    record id.
    """
    place, name = os.path.split(pnl_lines.rstrip("/"))
    files = os.path.join(place, f"{{{name}}}")  # a stream reads a single file only by a pattern
    reader = spark.readStream.schema(spark.read.parquet(pnl_lines).schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    writer = reader.parquet(files).writeStream.foreachBatch(lambda batch, number: take_in(batch, number, target))
    trigger = {"processingTime": processing_time} if processing_time else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint_location).trigger(**trigger).start()


def monthly_totals(spark: SparkSession, target: str) -> DataFrame:
    """Current counts and actual net sales in group currency of every company and month taken in."""
    changes = spark.read.schema(_TOTALS).parquet(f"{target}/totals")
    names = [f.name for f in changes.schema.fields[2:] if f.name != _BATCH]
    return changes.groupBy("COMP_CODE", "CALYEARMONTH").agg(*[F.sum(n).cast(changes.schema[n].dataType).alias(n) for n in names])
