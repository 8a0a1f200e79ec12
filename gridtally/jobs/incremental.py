"""Incremental refresh of the monthly mart, recomputing only company-months with new rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from gridtally import schemas
from gridtally.config import DEFAULT_POLICY, Policy
from gridtally.functions.clock import timestamp_ntz_lit
from gridtally.functions.parsing import parse_month
from gridtally.operators.joins import lookup_join, anti_join, tagged_union, union_all
from gridtally.operators.kpi_tables import KpiTables
from gridtally.schemas import COMPANY_MONTH, FEEDERS, FEEDS, KPI_MART, Table, columns
from gridtally.session import run_concurrently
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.feeds import FeedFolder, Feeds
from gridtally.sources.stored_table import BatchId, StoredTable, month_partition
from gridtally.sources.workspace import materialize, scratch_folder

_DATE_COLUMN_BY_TABLE = {schemas.EVENTS: "event_start", schemas.REPORTS: "outage_date"}
_INCREMENT = "increment"

_FILE_COLUMNS = columns("feed string, path string, length bigint, modified bigint")

# Each entry records the arrival time range [since, until) that an increment ingests from a file.
_LEDGER_COLUMNS = _FILE_COLUMNS | columns(
    "since timestamp_ntz, until timestamp_ntz, starts_over boolean"
)


class IncrementalMart:
    """Incrementally refreshed monthly mart, with a ledger of processed files.

    New rows are detected by file, regardless of their timestamps. Each increment is first recorded
    in the ledger, then its rows are written to monthly partitions, and finally the mart is updated.
    Every step is tagged with the increment number, so the next refresh completes an interrupted
    increment exactly once.

    ``refreshed`` flags the rows replaced by the last increment. A full rebuild is triggered if the
    feeder register changes or a processed file is modified or deleted.
    """

    def __init__(
        self, spark: SparkSession, location: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        def open_feed_table(table: Table) -> StoredTable:
            id_columns = (*schemas.EVENTS.key, *schemas.REPORTS.key)
            unused_columns = {*schemas.DESCRIPTIVE_COLUMNS, *id_columns, "received_at"}
            schema = {
                name: data_type
                for name, data_type in table.columns.items()
                if name not in unused_columns
            }
            path = f"{location}/{table.name}"
            return StoredTable(
                spark, path, schema | {"month": "string"}, month_partition()
            )

        self._ledger = StoredTable(spark, f"{location}/ledger", _LEDGER_COLUMNS)
        self._applied = {table: open_feed_table(table) for table in FEEDS}
        self._mart = StoredTable(
            spark, f"{location}/mart", KPI_MART.columns | {"refreshed": "boolean"}
        )
        self._policy = policy

    def read(self) -> DataFrame:
        return self._mart.read()

    def ledger(self) -> DataFrame:
        """Return each processed file with its arrival time high-water mark, ``until``."""
        return (
            self._ledger.read()
            .groupBy(*_FILE_COLUMNS)
            .agg(F.max("until").alias("until"))
        )

    def refresh(self, feeds: FeedFolder, until: datetime = datetime.max) -> None:
        """Apply the rows received before ``until``, or all available rows by default."""
        listings = {table.name: feeds.files(table) for table in schemas.KPI_INPUTS}
        files = tagged_union(listings, "feed")
        full_rebuild = self._must_start_over(files)
        if not full_rebuild:
            self._finish_increment(feeds)
        self._plan_increment(files, until, full_rebuild)
        self._finish_increment(feeds)

    @property
    def _increment(self) -> BatchId:
        """Batch ID of the latest increment recorded in the ledger."""
        return BatchId(_INCREMENT, self._ledger.progress.get(_INCREMENT, -1))

    def _must_start_over(self, files: DataFrame) -> bool:
        known_files = self.ledger()
        new_register_files = anti_join(files, known_files, *_FILE_COLUMNS).filter(
            col("feed") == FEEDERS.name
        )
        return not union_all(
            [anti_join(known_files, files, *_FILE_COLUMNS), new_register_files]
        ).isEmpty()

    def _plan_increment(
        self, files: DataFrame, until: datetime, full_rebuild: bool
    ) -> None:
        known_files = self.ledger().limit(0) if full_rebuild else self.ledger()
        watermarks = known_files.withColumnRenamed("until", "since")
        entries = files.join(watermarks, list(_FILE_COLUMNS), "left").withColumns(
            {
                "since": coalesce("since", timestamp_ntz_lit(datetime.min)),
                "until": timestamp_ntz_lit(until),
                "starts_over": lit(full_rebuild),
            }
        )
        entries = entries.filter("since < until")
        if not entries.isEmpty():
            write_ledger = (
                self._ledger.overwrite if full_rebuild else self._ledger.append
            )
            write_ledger(entries, BatchId(_INCREMENT, self._increment.number + 1))

    def _finish_increment(self, feeds: FeedFolder) -> None:
        batch_id = self._increment
        if self._mart.has_applied(batch_id):
            return
        # Safe to collect: one row per new file, comparable to Spark's own file listing.
        entries = self._ledger.last_rows().collect()
        full_rebuild = entries[0].starts_over

        def ingest_feed(table: Table) -> None:
            target = self._applied[table]
            feed_entries = [e for e in entries if e.feed == table.name]
            dfs = [target.read(())]
            for time_range in {(entry.since, entry.until) for entry in feed_entries}:
                paths = [
                    entry.path
                    for entry in feed_entries
                    if (entry.since, entry.until) == time_range
                ]
                dfs.append(
                    _with_month(
                        _filter_received_between(feeds.read(table, paths), *time_range),
                        table,
                    )
                )
            (target.overwrite if full_rebuild else target.append)(
                union_all(dfs), batch_id
            )

        run_concurrently(feeds.spark, ingest_feed, FEEDS)
        if full_rebuild:
            all_inputs = {
                table: stored.read() for table, stored in self._applied.items()
            }
            self._mart.overwrite(
                self._computed(feeds, all_inputs, refreshed=False), batch_id
            )
        else:
            self._replace_touched_months(feeds, batch_id)

    def _replace_touched_months(self, feeds: FeedFolder, batch_id: BatchId) -> None:
        months = set().union(
            *(stored.last_partitions for stored in self._applied.values())
        )
        new_rows = union_all(stored.last_rows() for stored in self._applied.values())
        with scratch_folder(feeds.spark, "increment") as scratch:
            affected_keys = materialize(
                new_rows.select(*COMPANY_MONTH).distinct(), "touched", scratch
            )
            affected_inputs = {
                table: lookup_join(
                    stored.read(months), affected_keys, COMPANY_MONTH, "left_semi"
                )
                for table, stored in self._applied.items()
            }
            unchanged = lookup_join(
                self.read(), affected_keys, COMPANY_MONTH, "left_anti"
            )
            recomputed = self._computed(feeds, affected_inputs, refreshed=True)
            self._mart.overwrite(
                recomputed.unionByName(unchanged.withColumn("refreshed", lit(False))),
                batch_id,
            )

    def _computed(
        self, feeds: Feeds, feed_dfs: dict[Table, DataFrame], refreshed: bool
    ) -> DataFrame:
        inputs = feed_dfs | {FEEDERS: feeds.feeders}
        conformed_feeds = Feeds(
            feeds.spark, lambda table: conform_to_schema(inputs[table], table.columns)
        )
        return KpiTables(conformed_feeds, self._policy).mart.withColumn(
            "refreshed", lit(refreshed)
        )


def _filter_received_between(
    df: DataFrame, since: datetime, until: datetime
) -> DataFrame:
    """Filter ``received_at`` to ``[since, until)``, keeping nulls only for an open-ended range."""
    received_at = col("received_at")
    if until == datetime.max:
        return df.filter(
            (received_at >= timestamp_ntz_lit(since)) | received_at.isNull()
        )
    return df.filter(
        (received_at >= timestamp_ntz_lit(since))
        & (received_at < timestamp_ntz_lit(until))
    )


def _with_month(df: DataFrame, table: Table) -> DataFrame:
    return (
        df.withColumn("month", parse_month(_DATE_COLUMN_BY_TABLE[table]))
        if table in _DATE_COLUMN_BY_TABLE
        else df
    )
