"""Base classes for streaming jobs: one location for output and checkpoints, two trigger modes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from gridtally.schemas import Table
from gridtally.sources.folded_table import MergeOnReadTable
from gridtally.sources.stored_table import BatchId, StoredTable

# Keep state on disk rather than on the heap, and upload only each batch's changelog.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(ABC):
    """A streaming job that resumes from its checkpoint when restarted with the same location.

    The raw feeds in ``stream_inputs`` are passed to :meth:`start`. The tables in ``static_inputs``
    are passed to the constructor, after the location.
    """

    stream_inputs: tuple[Table, ...]
    static_inputs: tuple[Table, ...] = ()

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._spark = spark
        self._location = location

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current output."""

    @abstractmethod
    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, keyed by checkpoint name."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Start the job's queries on the raw feed streams.

        If ``every`` is set, run indefinitely at that trigger interval. Otherwise, process the
        available data and stop.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint_root = f"{self._location}/progress"
        with _streaming_defaults(self._spark):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{checkpoint_root}/{name}"
                )
                for name, writer in self._writers(*streams).items()
            ]

    def catch_up(self, *streams: DataFrame) -> DataFrame:
        """Process all available data, then return the output."""
        queries = self.start(*streams)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()
        return self.read()


class TableStreamJob(StreamJob):
    """A job that applies each micro-batch to stored tables.

    On restart, Spark replays the last batch with the same ID, and each table skips batches that it
    has already committed. This gives exactly-once semantics.
    """

    _output_mode = "append"

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to ``_apply``."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        """Apply one micro-batch to the stored tables."""

    def _writers(self, *streams: DataFrame) -> dict[str, DataStreamWriter]:
        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self._apply(batch_df, BatchId("stream", batch_number))

        writer = self._prepare(*streams).writeStream.outputMode(self._output_mode)
        return {"tables": writer.foreachBatch(process_batch)}


class KeyedStreamJob(TableStreamJob):
    """A job that uses streaming state to detect each batch's changes and writes only those."""

    def __init__(
        self, spark: SparkSession, location: str, table: MergeOnReadTable
    ) -> None:
        super().__init__(spark, location)
        self._table = table

    def read(self) -> DataFrame:
        return self._table.read()

    def backfill(self, *streams: DataFrame) -> DataFrame:
        """Process the historical backlog, then compact the table for fast reads."""
        self.catch_up(*streams)
        self._table.settle()
        return self.read()

    def _changes(self, batch_df: DataFrame) -> DataFrame:
        """Return the changes to write to the table for one micro-batch."""
        return batch_df

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        restore_state(batch_df, batch_id, self._table)
        self._table.add(self._changes(batch_df), batch_id)


def restore_state(
    batch_df: DataFrame, batch_id: BatchId, table: MergeOnReadTable | StoredTable
) -> None:
    """Force evaluation of a replayed batch that the table will skip, so Spark commits its state."""
    if table.has_applied(batch_id):
        batch_df.write.format("noop").mode("append").save()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate a stream at a cost of two state lookups per row, regardless of history size.

    Rows are first deduplicated within their input partition, so a heavily duplicated row cannot
    skew the single task that holds its state.
    """
    tagged_df = stream_df.withColumn("_split", spark_partition_id())
    return tagged_df.dropDuplicates().drop("_split").dropDuplicates()


@contextmanager
def _streaming_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply defaults for unset state store configs, which queries copy on start."""
    unset_keys = [key for key in _STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, _STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
