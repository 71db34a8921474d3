"""Keeping the reporting table current as new source files land.

The two fact tables are folders that receive new Parquet files. A Structured
Streaming query watches both folders; each micro-batch holds only the new
rows, from which it derives the load-key groups they touch. ``foreachBatch``
then recomputes exactly those groups from the full sources (history plus the
new files) and replaces them in the stored table by delete-then-insert.

Replaying a micro-batch after a failure recomputes the same groups from the
same sources and writes the same rows, so the sink is idempotent; the
stream's checkpoint records which files were processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from finmart import schema as S
from finmart.operators import pnl_reporting_filter
from finmart.plans.mart import finance_mart
from finmart.plans.refresh import growth_load_key, pnl_load_key, relabelled_groups, sources_in_groups
from finmart.schema import qcol
from finmart.session import staged
from finmart.sources import SourcePaths, Sources
from finmart.sources.load import load_delete_insert, load_full, read_table


def touched_groups(new_pnl: DataFrame, new_growth: DataFrame) -> DataFrame:
    """Distinct load-key groups of newly arrived rows."""
    pnl = pnl_reporting_filter(new_pnl).select(*pnl_load_key())
    growth = new_growth.select(*growth_load_key())
    return pnl.unionByName(growth).select(*[qcol(k) for k in S.LOAD_KEY]).distinct()


def refresh_groups(spark: SparkSession, paths: SourcePaths, target: str, groups: DataFrame, **options) -> None:
    """Recompute the given key groups, and those with outdated texts, from the full sources and replace them."""
    sources = Sources.read(spark, paths)
    stored = read_table(spark, target)
    if stored is None:
        load_full(finance_mart(sources, incremental=False, **options), target)
        return
    labels = {k: v for k, v in options.items() if k in ("align_geography", "category_label")}
    groups = staged(groups.unionByName(relabelled_groups(stored, sources, **labels)), "groups")
    batch = finance_mart(sources_in_groups(sources, groups), incremental=True, **options)
    load_delete_insert(spark, batch, target)


def start_refresh_stream(
    spark: SparkSession,
    paths: SourcePaths,
    target: str,
    checkpoint_location: str,
    available_now: bool = True,
    processing_time: str | None = None,
    **options,
) -> StreamingQuery:
    """Start the stream that refreshes ``target`` from new files in the fact folders.

    ``available_now`` processes every file present and stops; otherwise the
    query runs on ``processing_time`` (for example '5 minutes').
    """
    pnl_schema = spark.read.parquet(paths.pnl_lines).schema
    growth_schema = spark.read.parquet(paths.growth_lines).schema
    new_pnl = spark.readStream.schema(pnl_schema).parquet(paths.pnl_lines)
    new_growth = spark.readStream.schema(growth_schema).parquet(paths.growth_lines)
    keys = pnl_reporting_filter(new_pnl).select(*pnl_load_key()).unionByName(new_growth.select(*growth_load_key()))

    def apply(batch: DataFrame, epoch_id: int) -> None:
        refresh_groups(batch.sparkSession, paths, target, batch.distinct(), **options)

    writer = keys.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_location)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()
