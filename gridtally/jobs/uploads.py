"""Idempotent ingestion of manually uploaded CSV files into typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nvl,
    struct,
    when,
)

from gridtally import schemas
from gridtally.functions.labels import first_match
from gridtally.operators.validation import validate_reports
from gridtally.operators.versions import nullify_non_finite, latest
from gridtally.schemas import FEEDER_MONTH, Table, columns
from gridtally.session import run_concurrently
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.stored_table import BatchId, StoredTable, month_partition
from gridtally.sources.uploads import (
    RECORD_LINEAGE_COLUMNS,
    TEMPLATES,
    parse_uploaded_records,
)

INCOMPLETE = "incomplete_record"

_FILE_ID_COLUMNS = columns("file_id bigint")
_REJECTED_COLUMNS = RECORD_LINEAGE_COLUMNS | columns("record string, problem string")
_INITIAL_LOAD_BATCH = BatchId("starting-rows")


def _template_columns(feed: str, table: Table) -> dict[str, str]:
    return {name: table.columns[name] for name in TEMPLATES[feed]}


def _append_new_files(table: StoredTable, records: DataFrame) -> None:
    """Atomically append the records whose ``file_id`` is not already in the table."""
    existing_file_ids = table.read().select("file_id").dropna().distinct()
    table.append(records.join(existing_file_ids, "file_id", "left_anti"))


class _UploadTarget:
    """A target table for uploads, with a quarantine table for rejected records."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: dict[str, str],
        **table_options,
    ) -> None:
        self._table = StoredTable(spark, f"{location}/records", schema, **table_options)
        self._quarantine = StoredTable(
            spark, f"{location}/quarantine", _REJECTED_COLUMNS
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def quarantined(self) -> DataFrame:
        """Return the raw rejected records with their file, position and ``problem``."""
        return self._quarantine.read()

    def _take(self, records: DataFrame) -> None:
        """Store valid records and quarantine the rest. Each write is independently idempotent."""
        steps = (
            lambda: self._store(records.filter("problem IS NULL")),
            lambda: _append_new_files(
                self._quarantine, records.filter("problem IS NOT NULL")
            ),
        )
        run_concurrently(records.sparkSession, lambda step: step(), steps)

    def _store(self, records: DataFrame) -> None:
        _append_new_files(self._table, records)


class UploadedEvents(_UploadTarget):
    """Typed telemetry events from uploaded files, tagged with their ``file_id``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        event_columns = _template_columns("scada", schemas.VALIDATED_EVENTS)
        super().__init__(spark, location, _FILE_ID_COLUMNS | event_columns)

    def ingest(self, files: DataFrame) -> None:
        self._take(parse_uploaded_records(files, "scada"))


class ReportTable(_UploadTarget):
    """Validated outage reports, from the feed (``file_id`` is null) and from uploaded files."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = schemas.VALIDATED_REPORTS
        super().__init__(
            spark,
            location,
            {**schema.columns, **_FILE_ID_COLUMNS},
            partition=month_partition(),
            order_by=schema.order_by,
        )

    def start_from(self, raw_reports: DataFrame) -> None:
        """Run the initial load from the feed. No-op if already loaded."""
        self._table.append(validate_reports(raw_reports), _INITIAL_LOAD_BATCH)

    def ingest(self, files: DataFrame) -> None:
        self._take(validate_reports(parse_uploaded_records(files, "oms")))

    def summary(self) -> DataFrame:
        """Count rows by source and sum customers and complaints, per month and validation flag."""
        agg_exprs = (
            "count_if(file_id IS NULL) AS feed_rows",
            "count(file_id) AS uploaded_rows",
            "nvl(sum(customers_interrupted), 0) AS customers_interrupted",
            "nvl(sum(complaints_count), 0) AS complaints_count",
        )
        return (
            self.read().groupBy("month", "validation_flag").agg(*map(expr, agg_exprs))
        )


class EnergyTable(_UploadTarget):
    """The current energy balance per feeder-month, with restatements upserted from uploads.

    ``action`` indicates whether a row was ``kept`` from the feed, ``updated`` by a file, or
    ``inserted`` for a feeder-month missing from the feed.
    """

    def __init__(self, spark: SparkSession, location: str) -> None:
        schema = {
            **columns("month string, feeder_id string, company_name string"),
            **schemas.ENERGY_MEASURES,
            **columns("received_at timestamp_ntz, action string, file_id bigint"),
        }
        super().__init__(spark, location, schema, partition=month_partition())

    def start_from(self, energy: DataFrame) -> None:
        """Run the initial load from the feed's latest records. No-op if already loaded."""
        feed_records = energy.select(
            *FEEDER_MONTH,
            "company_name",
            *nullify_non_finite(schemas.ENERGY_MEASURES),
            "received_at",
            lit("kept").alias("action"),
        )
        self._table.merge(feed_records, self._combine, _INITIAL_LOAD_BATCH)

    def ingest(self, files: DataFrame) -> None:
        """Upsert restatements. Every column is required because a record replaces a whole row."""
        template = _template_columns("energy", schemas.ENERGY)
        has_nulls = expr(" OR ".join(f"{name} IS NULL" for name in template))
        records = conform_to_schema(
            parse_uploaded_records(files, "energy"), template | _REJECTED_COLUMNS
        )
        self._take(
            records.withColumn("problem", nvl("problem", when(has_nulls, INCOMPLETE)))
        )

    def _store(self, records: DataFrame) -> None:
        latest_records = latest(
            records.drop("record", "problem"),
            FEEDER_MONTH,
            order=struct("received_at", "file_id", "record_number"),
        )
        self._table.merge(latest_records, self._combine)

    @staticmethod
    def _combine(records: DataFrame) -> DataFrame:
        """Keep the latest row per key. On ties, prefer stored rows to uploads (null ``action``)."""
        latest_records = latest(
            records,
            FEEDER_MONTH,
            order=struct("received_at", isnotnull("action")),
            in_feed=bool_or(col("action") != "inserted"),
        )
        action_conditions = {"kept": isnull("file_id"), "updated": col("in_feed")}
        return latest_records.withColumn(
            "action", first_match(action_conditions, "inserted")
        )
