"""Read feeds as file streams from their landing folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.schemas import Table, to_ddl
from gridtally.sources.arrivals import REPLAY_BATCHES, arrival_batch_index
from gridtally.sources.binding import rename_company
from gridtally.sources.feeds import parquet_path, read_source_table
from gridtally.sources.filesystem import Folder
from gridtally.sources.workspace import create_work_folder

BATCH_BYTES = 64 << 30

# Small row groups allow each replay file to be split across several tasks.
_ROW_GROUP_BYTES = 2 * 1024 * 1024


def read_landing(
    spark: SparkSession, table: Table, folder: str, max_batch_bytes: int = BATCH_BYTES
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema.

    The folder may be partitioned, just as for a batch read. Each micro-batch reads whole files up
    to ``max_batch_bytes``, and always at least one file.
    """
    return rename_company(
        spark.readStream.schema(to_ddl(table.delivered_columns))
        .option("maxBytesPerTrigger", max_batch_bytes)
        # By default Spark ignores a file whose timestamp is a week older than the newest one.
        .option("maxFileAge", "36500d")
        .parquet(folder)
    ).select(*table.names)


def replay_feed(
    spark: SparkSession,
    table: Table,
    data_folder: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a stored feed as a stream, split into micro-batches by arrival time.

    Supports any feed that can be read in batch mode, even a single file. This copies the data once,
    without a shuffle; use :func:`read_landing` to stream a folder in place.
    """
    source_df = read_source_table(spark, table, parquet_path(data_folder, table))
    folder = f"{create_work_folder(spark, 'landing')}/{table.name}"
    arrivals_df = source_df.withColumn(
        "arrival", arrival_batch_index(source_df, num_batches)
    )
    writer = arrivals_df.write.option("parquet.block.size", _ROW_GROUP_BYTES)
    writer.partitionBy("arrival").parquet(folder)
    bytes_per_batch = Folder(spark, folder).size() // num_batches + 1
    return read_landing(spark, table, folder, min(bytes_per_batch, BATCH_BYTES))
