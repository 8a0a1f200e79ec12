"""Ingest manually uploaded files and publish the monthly KPI mart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count

from gridtally import schemas
from gridtally.config import DEFAULT_POLICY, Policy
from gridtally.functions.labels import null_if_empty
from gridtally.jobs.uploads import EnergyTable, ReportTable, UploadedEvents
from gridtally.operators import facts, kpis, validation
from gridtally.operators.joins import tagged_union
from gridtally.schemas import FACT_GRAIN, KPI_MART
from gridtally.session import run_concurrently
from gridtally.sources.binding import conform_to_schema
from gridtally.sources.feeds import Feeds
from gridtally.sources.parquet_tables import publish_table

_KPI_BEFORE_ALIASES = {
    "saidi_hours_per_customer": "saidi_before",
    "total_loss_pct": "loss_before_pct",
    "management_flag": "flag_before",
}


def _count_non_empty(col_name: str) -> Column:
    return count(null_if_empty(col_name))


class UploadedMart:
    """The unsplit monthly KPI mart, built from the feeds and all files uploaded so far.

    Report and energy feeds are loaded the first time the location is used. Events and reports
    without an ID contribute to all sums but are excluded from outage and record counts.
    """

    def __init__(
        self, feeds: Feeds, location: str, policy: Policy = DEFAULT_POLICY
    ) -> None:
        self._feeds = feeds
        self._location = location
        self._policy = policy
        self._events = UploadedEvents(feeds.spark, f"{location}/events")
        self._reports = ReportTable(feeds.spark, f"{location}/reports")
        self._energy = EnergyTable(feeds.spark, f"{location}/energy")
        self._targets = {
            "scada": self._events,
            "oms": self._reports,
            "energy": self._energy,
        }

    def quarantined(self) -> DataFrame:
        """Return all rejected records with their ``feed``, file, position and rejection reason."""
        rejected_by_feed = {
            feed: target.quarantined() for feed, target in self._targets.items()
        }
        return tagged_union(rejected_by_feed, "feed")

    def publish(self, files: DataFrame | None = None) -> DataFrame:
        """Ingest ``files``, if given, and publish the mart. Ingestion is idempotent."""
        spark = self._feeds.spark
        initial_data = {
            self._reports: self._feeds.reports,
            self._energy: self._feeds.energy,
        }
        run_concurrently(
            spark, lambda table: table.start_from(initial_data[table]), initial_data
        )
        if files is not None:
            run_concurrently(
                spark, lambda target: target.ingest(files), self._targets.values()
            )
        return publish_table(self._mart(), KPI_MART, f"{self._location}/mart")

    def _mart(self) -> DataFrame:
        feeds, reports = self._feeds, self._reports.read()
        uploaded = conform_to_schema(self._events.read(), schemas.EVENTS.columns)
        events = validation.validate_events(
            feeds.events.unionByName(uploaded), self._policy
        )
        totals = facts.report_totals(
            reports, feeds.feeders, _count_non_empty("oms_report_id")
        )
        monthly_kpis = kpis.monthly_indicators(
            facts.outage_fact_from_totals(totals, feeds.feeders),
            facts.commercial_fact(
                self._energy.read(), feeds.billing, feeds.meter, feeds.feeders
            ),
            facts.customer_base(feeds.feeders),
        )
        validity = validation.source_validity(
            validation.flag_counts(events, _count_non_empty("scada_event_id")),
            validation.flag_counts(reports, _count_non_empty("oms_report_id")),
        )
        return kpis.kpi_mart(monthly_kpis, validity, self._policy)


def compare_headline_kpis(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the headline KPIs of ``after`` with each row's previous SAIDI, loss and flag."""
    previous = before.select(*FACT_GRAIN, *_KPI_BEFORE_ALIASES).withColumnsRenamed(
        _KPI_BEFORE_ALIASES
    )
    return after.join(previous, list(FACT_GRAIN), "left").select(
        *FACT_GRAIN,
        "outage_events",
        "saidi_hours_per_customer",
        "saifi_interruptions_per_customer",
        "total_loss_pct",
        "non_technical_loss_pct",
        "scada_validity_pct",
        "oms_validity_pct",
        "data_quality_score_pct",
        "management_flag",
        *_KPI_BEFORE_ALIASES.values(),
    )
