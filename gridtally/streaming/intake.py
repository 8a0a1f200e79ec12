"""Streaming ingestion jobs that validate events and deduplicate reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from gridtally.operators.joins import tagged_union
from gridtally.operators.validation import IS_VALID, validate_events
from gridtally.schemas import EVENTS, REPORTS, VALIDATED_EVENTS
from gridtally.sources.parquet_tables import read_table
from gridtally.sources.stored_table import BatchId, StoredTable
from gridtally.streaming.job import (
    StreamJob,
    TableStreamJob,
    deduplicate_stream,
    restore_state,
)

_ROUTE_FILTERS = {"validated": IS_VALID, "quarantine": f"NOT ({IS_VALID})"}
_MESSAGE_SCHEMA = {
    name: dtype for name, dtype in REPORTS.columns.items() if name != "received_at"
}


class EventRouter(StreamJob):
    """Appends valid events to a table partitioned by month and quarantines invalid ones."""

    stream_inputs = (EVENTS,)

    def read(self) -> DataFrame:
        """Return the union of both outputs, with ``destination`` identifying each row's table."""
        outputs = {
            name: read_table(self._spark, VALIDATED_EVENTS, f"{self._location}/{name}")
            for name in _ROUTE_FILTERS
        }
        return tagged_union(outputs, "destination")

    def _writers(self, events_df: DataFrame) -> dict[str, DataStreamWriter]:
        validated_df = validate_events(events_df)
        writers = {
            name: validated_df.filter(predicate)
            .writeStream.format("parquet")
            .option("path", f"{self._location}/{name}")
            for name, predicate in _ROUTE_FILTERS.items()
        }
        return writers | {"validated": writers["validated"].partitionBy("month")}


class ReportDeduplicator(TableStreamJob):
    """Deduplicates report messages by content, so corrections are kept.

    Duplicates can arrive at any time, so messages are never evicted from the state store.
    """

    stream_inputs = (REPORTS,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._messages = StoredTable(spark, f"{location}/messages", _MESSAGE_SCHEMA)

    def read(self) -> DataFrame:
        return self._messages.read()

    def _prepare(self, reports_df: DataFrame) -> DataFrame:
        return deduplicate_stream(reports_df.select(*_MESSAGE_SCHEMA))

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        restore_state(batch_df, batch_id, self._messages)
        self._messages.append(batch_df, batch_id)
