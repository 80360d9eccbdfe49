"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table outlives any executor, cuts the lineage, and tells the planner its true size, so
that Spark broadcasts it only when it is small.
"""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ladderlake.paths import SharedPath, TemporaryFolder

_scoped_folders: ContextVar[list[TemporaryFolder] | None] = ContextVar(
    "scratch", default=None
)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory, falling back to a default only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    return os.environ.get("LADDERLAKE_LOCAL_SCRATCH") or spark.conf.get(
        "spark.sql.warehouse.dir"
    )


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a folder that is deleted when the enclosing ``scratch_scope`` or the application exits."""
    folder = TemporaryFolder(SharedPath(spark, _get_checkpoint_dir(spark)), label)
    tracked_folders = _scoped_folders.get()
    if tracked_folders is not None:
        tracked_folders.append(folder)
    return str(folder.path)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created in a ``with`` block or decorated function on exit."""
    tracked_folders: list[TemporaryFolder] = []
    token = _scoped_folders.set(tracked_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in tracked_folders:
            folder.discard()


def materialize(
    df: DataFrame, label: str, spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write ``df`` to a scratch table and return a DataFrame that reads it back.

    Pass ``spark`` to move a micro-batch out of its streaming session, where AQE is disabled.
    """
    spark = spark or df.sparkSession
    path = f"{create_scratch_folder(spark, label)}/rows"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_broadcastable(df: DataFrame) -> bool:
    """Return whether the planner's size estimate is within the session's broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return (
        int(str(estimated_bytes)) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def measured(df: DataFrame, label: str) -> DataFrame:
    """Materialize the smaller side of a join to give the planner accurate size statistics.

    Estimates after joins and aggregations are far too high, which Spark would detect only after
    shuffling the large side. A DataFrame that is already broadcastable is returned unchanged.
    """
    return df if is_broadcastable(df) else materialize(df, label)
