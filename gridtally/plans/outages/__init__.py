"""Queries for outage history, customer impact, causes and audits of published indices."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.operators import (
    episodes,
    reconciliation,
    reliability,
    saidi_audit,
    sketches,
)
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.feeds import Feeds


def planned_unplanned_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly SAIDI and SAIFI separately for planned and unplanned outages."""
    tables = kpi_tables(spark, data_dir)
    return reliability.planned_unplanned_split(tables.reports, tables.feeds.feeders)


def outage_cause_pareto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's recorded outage causes by customer minutes interrupted, descending."""
    tables = kpi_tables(spark, data_dir)
    return reliability.cause_pareto(
        tables.reports, tables.feeds.events, tables.feeds.feeders
    )


def major_event_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily SAIDI and flag major event days, which regulators assess separately."""
    tables = kpi_tables(spark, data_dir)
    return reliability.major_event_days(tables.reports, tables.feeds.feeders)


def saidi_without_major_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly SAIDI with and without major event days."""
    return reliability.without_major_events(major_event_days(spark, data_dir))


def worst_feeders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten feeders by customer minutes interrupted per company and year."""
    tables = kpi_tables(spark, data_dir)
    return reliability.worst_feeders(tables.reports, tables.feeds.feeders)


def reliability_by_customer_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate customer counts and outage hours by company, customer type and meter type."""
    tables = kpi_tables(spark, data_dir)
    feeds = tables.feeds
    return reliability.reliability_by_customer_type(
        tables.reports, feeds.customers, feeds.feeders
    )


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each feeder's overlapping trips into episodes and compute time between failures."""
    return episodes.outage_episodes(kpi_tables(spark, data_dir).events)


def feeder_availability(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute each feeder's monthly availability as the share of time in service."""
    feeders = Feeds.from_parquet(spark, data_dir).feeders
    return episodes.feeder_availability(
        outage_episodes(spark, data_dir), feeders, period
    )


def momentary_interruptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAIFI (interruptions of five minutes or less per customer) by company and month."""
    feeders = Feeds.from_parquet(spark, data_dir).feeders
    return episodes.momentary_interruptions(outage_episodes(spark, data_dir), feeders)


def peak_concurrent_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when concurrent feeder outages peaked for each company and month."""
    feeders = Feeds.from_parquet(spark, data_dir).feeders
    return episodes.peak_concurrent_outages(outage_episodes(spark, data_dir), feeders)


def scada_oms_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile reports with their linked events and identify unreported events."""
    tables = kpi_tables(spark, data_dir)
    return reconciliation.reconcile(tables.reports, tables.events)


def unlinked_report_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a matching telemetry event for each valid unlinked report."""
    tables = kpi_tables(spark, data_dir)
    return reconciliation.match_unlinked_reports(tables.reports, tables.events)


def outage_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group reports into incidents, connected transitively by shared event links or feeder-days."""
    return reconciliation.incident_groups(kpi_tables(spark, data_dir).reports)


def saidi_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report's contribution to SAIDI, or its exclusion reason."""
    tables = kpi_tables(spark, data_dir)
    return saidi_audit.source_trace(tables.reports, tables.feeds.feeders)


def saidi_double_counting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much resent, superseded and duplicate reports inflate monthly SAIDI."""
    tables = kpi_tables(spark, data_dir)
    return saidi_audit.double_counting(tables.reports, tables.feeds.feeders)


def saidi_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how late-arriving and corrected reports changed monthly SAIDI after month close."""
    tables = kpi_tables(spark, data_dir)
    return saidi_audit.restatement(tables.reports, tables.feeds.feeders)


def duration_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate median and tail percentiles of trip duration per company and month."""
    return sketches.duration_percentiles(kpi_tables(spark, data_dir).events)


def affected_feeders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each company's distinct count of feeders with an outage by day, month and year."""
    tables = kpi_tables(spark, data_dir)
    return sketches.affected_feeders(tables.reports, tables.feeds.feeders)
