"""Read and write declared tables as Parquet, partitioned and sorted for their query patterns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.schemas import Table, to_ddl
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.commits import get_current_release, new_release
from gridtally.task_size import TASK_BYTES, limit_task_size

# Releases are retained, so they use stronger compression than scratch data. Row groups are not
# splittable, and without a per-file limit, highly compressible data puts millions of rows in a task.
TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(TASK_BYTES // 2),
    "maxRecordsPerFile": "500000",
}


def write_partitioned(
    rows: DataFrame,
    path: str,
    partition_by: Sequence[str],
    order_by: Sequence[str] = (),
    rebalance: bool = False,
    **options: str,
) -> None:
    """Write partitioned Parquet, sorting each file so that readers can skip row groups.

    Feeds arrive in time order, so each input task covers few months and no shuffle is needed.
    After a shuffle by key, every task holds a few rows of every partition. ``rebalance`` then
    coalesces small partitions into one file each, while still splitting large ones across tasks.
    """
    distributed_df = rows.hint("rebalance", *partition_by) if rebalance else rows
    with limit_task_size(rows.sparkSession):
        sorted_df = distributed_df.sortWithinPartitions(*partition_by, *order_by)
        sorted_df.write.partitionBy(*partition_by).save(path, "parquet", **options)


def write_table(rows: DataFrame, table: Table, path: str) -> DataFrame:
    """Write rows to a new folder using the table's schema and layout, and read them back."""
    rows = conform_to_schema(rows, table.columns)
    if table.partition_by:
        layout = (table.partition_by, table.order_by, table.rebalance)
        write_partitioned(rows, path, *layout, **TABLE_OPTIONS)
    else:
        sorted_df = rows.orderBy(*table.order_by) if table.order_by else rows
        sorted_df.write.save(path, "parquet", **TABLE_OPTIONS)
    return read_table(rows.sparkSession, table, path)


def read_table(spark: SparkSession, table: Table, path: str) -> DataFrame:
    return conform_to_schema(
        spark.read.schema(to_ddl(table.columns)).parquet(path), table.columns
    )


def publish_table(rows: DataFrame, table: Table, location: str) -> DataFrame:
    """Atomically replace the table at ``location`` and return the published rows."""
    with new_release(rows.sparkSession, location) as release_path:
        return write_table(rows, table, release_path)


def read_published_table(spark: SparkSession, table: Table, location: str) -> DataFrame:
    """Read the latest release that :func:`publish_table` published at ``location``."""
    return read_table(spark, table, get_current_release(spark, location))
