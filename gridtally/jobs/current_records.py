"""Current-state tables maintained from feeds that contain redeliveries and corrections.

Results are independent of batch boundaries and batch order. A correction can affect a record in
any month, so events and reports use merge-on-read: the cost of a merge depends only on its batch,
and the table is compacted once enough changes have accumulated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, count_distinct, lit, min_by, nvl2

from gridtally.functions import alias_columns
from gridtally.operators.joins import lookup_join
from gridtally.operators.validation import validate_events, validate_reports
from gridtally.operators.versions import as_submissions, latest, merge_submissions
from gridtally.schemas import SUBMISSIONS, VALIDATED_EVENTS, VALIDATED_REPORTS, columns
from gridtally.sources.folded_table import MergeOnReadTable
from gridtally.sources.stored_table import BatchId, StoredTable, month_partition

_EVENT_KEY = VALIDATED_EVENTS.key
_REPORT_KEY = VALIDATED_REPORTS.key
_REPORT_VERSION_KEY = (*_REPORT_KEY, "received_at")

_EVENT_COLUMNS = VALIDATED_EVENTS.columns | columns(
    "first_received_at timestamp_ntz, deliveries bigint"
)
_REPORT_COLUMNS = VALIDATED_REPORTS.columns | columns(
    "versions bigint, first_validation_flag string"
)


class CurrentEvents:
    """Latest version of each telemetry event, with its first arrival time and delivery count."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = MergeOnReadTable(
            spark,
            location,
            _EVENT_COLUMNS,
            _EVENT_KEY,
            _deduplicate_events,
            month_partition(),
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, raw_events: DataFrame, batch_name: str) -> None:
        """Validate and upsert raw events. ``batch_name`` makes replays idempotent."""
        validated_events = validate_events(raw_events).selectExpr(
            "*", "received_at AS first_received_at", "1L AS deliveries"
        )
        self._table.add(validated_events, BatchId(batch_name))

    def settle(self) -> None:
        """Compact the table to one row per event, partitioned by month, e.g. after a backfill."""
        self._table.settle()


def _deduplicate_events(rows: DataFrame) -> DataFrame:
    first_received_at = F.min("first_received_at")
    delivery_count = F.sum("deliveries")
    return latest(
        rows, _EVENT_KEY, first_received_at=first_received_at, deliveries=delivery_count
    )


class CurrentReports:
    """Latest version of each outage report, plus a deduplicated history of superseded versions.

    Current and historical rows are stored in separate monthly partitions but committed atomically.
    Versions are keyed by report id and arrival time, so replays are idempotent.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        partition_expr = concat(
            nvl2("versions", lit("current-"), lit("history-")), month_partition()
        )
        self._table = MergeOnReadTable(
            spark,
            location,
            _REPORT_COLUMNS,
            _REPORT_KEY,
            _deduplicate_report_versions,
            partition_expr,
        )

    def read(self) -> DataFrame:
        return self._table.read().filter("versions IS NOT NULL")

    def history(self) -> DataFrame:
        return (
            self._table.read()
            .filter("versions IS NULL")
            .select(*VALIDATED_REPORTS.names)
        )

    def merge(self, raw_reports: DataFrame) -> None:
        """Validate and upsert raw reports."""
        self._table.add(validate_reports(raw_reports))

    def settle(self) -> None:
        """Compact the current reports and their history, e.g. after a backfill."""
        self._table.settle()


def _deduplicate_report_versions(rows: DataFrame) -> DataFrame:
    """Keep one row per report version.

    ``versions`` and ``first_validation_flag`` are set only on each report's latest version.
    """
    versions = latest(rows.select(*VALIDATED_REPORTS.names), _REPORT_VERSION_KEY)
    summaries = rows.groupBy(*_REPORT_KEY).agg(
        *alias_columns(
            received_at=F.max("received_at"),
            versions=count_distinct("received_at"),
            first_validation_flag=min_by("validation_flag", "received_at"),
        )
    )
    return lookup_join(versions, summaries, _REPORT_VERSION_KEY)


class CurrentSubmissions:
    """One row per feeder and month, with the latest values from each of the three monthly feeds."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._table = StoredTable(
            spark, location, SUBMISSIONS.columns, month_partition()
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def merge(self, feed: str, updates: DataFrame) -> None:
        """Upsert ``energy``, ``billing`` or ``meter`` rows, preserving the other feeds' columns."""
        self._table.merge(as_submissions(feed, updates), merge_submissions)
