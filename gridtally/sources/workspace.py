"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gridtally.session import is_local
from gridtally.sources.filesystem import TempFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one in local mode only."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gridtally-"))
    return sc.getCheckpointDir()


def create_work_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage for the lifetime of the application."""
    return TempFolder(spark, get_shared_folder(spark), f"gridtally-{label}").path


@contextmanager
def scratch_folder(spark: SparkSession, label: str) -> Iterator[str]:
    """Yield a new, empty folder on shared storage and delete it on exit."""
    folder = TempFolder(spark, get_shared_folder(spark), f"gridtally-{label}")
    try:
        yield folder.path
    finally:
        folder.remove()


def materialize(rows: DataFrame, name: str, folder: str | None = None) -> DataFrame:
    """Write rows to Parquet, by default in a new work folder, and read them back.

    This truncates the lineage in a way that survives executor loss. Unlike an RDD checkpoint, it
    preserves column pruning, predicate pushdown and accurate size statistics for downstream reads.
    """
    spark = rows.sparkSession
    path = f"{folder or create_work_folder(spark, name)}/{name}"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
