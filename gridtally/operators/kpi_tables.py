"""Dependency graph of the tables derived from the raw feeds."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import wraps
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from gridtally import schemas
from gridtally.config import DEFAULT_POLICY, REPORTING_PERIOD, Period, Policy
from gridtally.operators import benchmark, facts, kpis, rollups, validation, versions
from gridtally.operators.joins import enable_exchange_reuse
from gridtally.schemas import Table
from gridtally.session import run_concurrently
from gridtally.sources.feeds import Feeds


def _locked_cached_property(build: Callable[[KpiTables], DataFrame]) -> property:
    """Create a thread-safe cached property; other threads wait instead of rebuilding the table."""

    @wraps(build)
    def get_or_build(self: KpiTables) -> DataFrame:
        with self._locks.setdefault(build, Lock()):
            if build not in self._built:
                self._built[build] = build(self)
            return self._built[build]

    return property(get_or_build)


def _skip_materialization(rows: DataFrame, table: Table) -> DataFrame:
    return rows


class KpiTables:
    """Tables derived from a set of feeds, exposed as lazy DataFrames planned on first access.

    ``period`` sets the months covered by the feeder mart. With ``unsplit``, the company mart keeps
    one row per company, region and month even where the energy feed is incomplete. With
    ``count_ids``, records with a null id contribute to sums but not to counts. Leave it off for
    feeds that always have ids, to avoid reading their widest column.

    ``store`` receives each declared table's lazy DataFrame and returns the one used downstream.
    To avoid recomputation, a job passes a function that writes the table and reads it back. It can
    then request all tables concurrently from multiple threads.
    """

    def __init__(
        self,
        feeds: Feeds,
        policy: Policy = DEFAULT_POLICY,
        period: Period = REPORTING_PERIOD,
        unsplit: bool = False,
        store: Callable[[DataFrame, Table], DataFrame] = _skip_materialization,
        count_ids: bool = False,
    ) -> None:
        self.feeds = feeds
        self._policy = policy
        self._period = period
        self._unsplit = unsplit
        self._store = store
        self._event_tally = count("scada_event_id") if count_ids else None
        self._report_tally = count("oms_report_id") if count_ids else None
        self._built: dict[Callable, DataFrame] = {}
        self._locks: dict[Callable, Lock] = {}

    def __getitem__(self, table: Table) -> DataFrame:
        """Return the DataFrame for a raw or derived mart table."""
        return (
            getattr(self, _DERIVED_TABLE_ATTRS[table])
            if table in _DERIVED_TABLE_ATTRS
            else self.feeds[table]
        )

    @_locked_cached_property
    def companies(self) -> DataFrame:
        return self._store(
            facts.company_dimension(self.feeds.feeders), schemas.COMPANIES
        )

    @_locked_cached_property
    def events(self) -> DataFrame:
        df = validation.validate_events(self.feeds.events, self._policy)
        return self._store(df, schemas.VALIDATED_EVENTS)

    @_locked_cached_property
    def reports(self) -> DataFrame:
        df = validation.validate_reports(self.feeds.reports, self._policy)
        return self._store(df, schemas.VALIDATED_REPORTS)

    @_locked_cached_property
    def validity(self) -> DataFrame:
        count_exprs = (self._event_tally, self._report_tally)
        counts = map(
            validation.flag_counts, self._together("events", "reports"), count_exprs
        )
        return validation.source_validity(*counts)

    @_locked_cached_property
    def outage_fact(self) -> DataFrame:
        df = facts.outage_fact_from_totals(self._report_totals, self.feeds.feeders)
        return self._store(df, schemas.OUTAGE_FACT)

    @_locked_cached_property
    def commercial_fact(self) -> DataFrame:
        feeds = self.feeds
        df = facts.commercial_fact(
            feeds.energy, feeds.billing, feeds.meter, feeds.feeders
        )
        return self._store(df, schemas.COMMERCIAL_FACT)

    @_locked_cached_property
    def indicators(self) -> DataFrame:
        """Mart rows without validity, quality score or management flag. Requires no telemetry."""
        customer_base = (
            facts.customer_base(self.feeds.feeders) if self._unsplit else None
        )
        return kpis.monthly_indicators(
            *self._together("outage_fact", "commercial_fact"), customer_base
        )

    @_locked_cached_property
    def mart(self) -> DataFrame:
        df = kpis.kpi_mart(
            *self._together("indicators", "_mart_validity"), self._policy
        )
        return self._store(df, schemas.KPI_MART)

    @_locked_cached_property
    def ranking(self) -> DataFrame:
        return self._store(benchmark.company_ranking(self.mart), schemas.RANKING)

    @_locked_cached_property
    def submissions(self) -> DataFrame:
        """The latest energy, billing and meter values for each feeder-month."""
        return versions.get_latest_submissions(**self.feeds.monthly)

    @_locked_cached_property
    def feeder_mart(self) -> DataFrame:
        df = rollups.feeder_mart(
            self.reports, self.submissions, self.feeds.feeders, self._period
        )
        return self._store(df, schemas.FEEDER_MART)

    @_locked_cached_property
    def _report_totals(self) -> DataFrame:
        return enable_exchange_reuse(
            facts.report_totals(self.reports, self.feeds.feeders, self._report_tally)
        )

    @_locked_cached_property
    def _mart_validity(self) -> DataFrame:
        """Source validity for the mart.

        Reuses the outage fact's aggregation unless reports are stored or ``count_ids`` is set.
        """
        if self._store is not _skip_materialization or self._report_tally is not None:
            return self.validity
        event_counts = validation.flag_counts(self.events)
        report_counts = self._report_totals.selectExpr(
            "*", "outage_events AS flagged", "outage_events AS records"
        )
        return validation.source_validity(event_counts, report_counts)

    def _together(self, *names: str) -> Iterable[DataFrame]:
        """Build independent tables concurrently."""
        return run_concurrently(
            self.feeds.spark, lambda name: getattr(self, name), names
        ).values()


_DERIVED_TABLE_ATTRS = {
    schemas.COMPANIES: "companies",
    schemas.VALIDATED_EVENTS: "events",
    schemas.VALIDATED_REPORTS: "reports",
    schemas.OUTAGE_FACT: "outage_fact",
    schemas.COMMERCIAL_FACT: "commercial_fact",
    schemas.KPI_MART: "mart",
    schemas.RANKING: "ranking",
}
