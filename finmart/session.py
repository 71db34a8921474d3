"""Session settings and the shared working folder.

Jobs that must cut lineage or stage output (iterative clustering, the
delete-then-insert load) write under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``. It is read from the session; nothing here invents a
machine-local folder.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings the model is tuned for; callers may override any of them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "finmart", conf: dict | None = None) -> SparkSession:
    """Get or create a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, rows go to Python workers in batches of about 4 MB, however long they are; this bounds the workers' memory."""
    name = "spark.sql.execution.arrow.maxBytesPerBatch"
    former = spark.conf.get(name)
    spark.conf.set(name, "4000000")
    try:
        yield
    finally:
        spark.conf.set(name, former)


class NoSharedFolderError(RuntimeError):
    """The session names no shared checkpoint folder."""


def shared_folder(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set on the context)."""
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise NoSharedFolderError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(folder)
    return folder


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique path under the shared folder for one job's staging output."""
    base = shared_folder(spark)
    return os.path.join(base, "finmart-work", f"{purpose}-{uuid.uuid4().hex}")


def staged(frame: DataFrame, purpose: str) -> DataFrame:
    """Write a frame once under the shared folder and read it back.

    Later steps then neither repeat the work nor lose it with an executor, and Spark knows the
    table's real size when it chooses a join.
    """
    path = new_work_path(frame.sparkSession, purpose)
    frame.write.parquet(path)
    stored = frame.sparkSession.read.schema(frame.schema).parquet(path)
    _STAGED[stored] = path
    return stored


_STAGED: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def remove_staged(*frames: DataFrame) -> None:
    """Delete the files of frames that :func:`staged` returned in this process; nothing may read them any more."""
    for frame in frames:
        context, path = frame.sparkSession.sparkContext, _STAGED.pop(frame)
        place = context._jvm.org.apache.hadoop.fs.Path(path)
        place.getFileSystem(context._jsc.hadoopConfiguration()).delete(place, True)
