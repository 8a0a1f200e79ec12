"""Data preparation queries: estimates, draft reports, asset labels and audit samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import preparation, sampling
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.feeds import Feeds


def estimate_energy_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate injected energy and technical loss from billed energy and assumed rates."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return preparation.estimate_energy(feeds.energy, feeds.feeders, feeds.rates)


def estimate_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate billed and collected revenue from billed energy, tariff and collection rate."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return preparation.estimate_revenue(feeds.energy, feeds.rates)


def event_end_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing event end times from the start time and clamped duration."""
    return preparation.repair_event_ends(kpi_tables(spark, data_dir).events)


def draft_outage_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate a numbered draft report for each unreported telemetry event."""
    tables = kpi_tables(spark, data_dir)
    feeds = tables.feeds
    return preparation.draft_outage_reports(tables.events, feeds.reports, feeds.feeders)


def asset_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each feeder a gapless sequential asset number and a standard name."""
    return preparation.asset_labels(Feeds.from_parquet(spark, data_dir).feeders)


def scada_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic pseudorandom sample of telemetry events."""
    return sampling.audit_sample(Feeds.from_parquet(spark, data_dir).events)


def customer_sample_by_quota(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic 1% sample of each feeder's customers, within fixed size bounds."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return sampling.customer_sample(feeds.customers, feeds.feeders)


def feeder_spot_check(spark: SparkSession, data_dir: str, count: int = 25) -> DataFrame:
    """Return a deterministic sample of exactly ``count`` registered feeders for a field audit."""
    return sampling.sample_count(
        Feeds.from_parquet(spark, data_dir).feeders, "feeder_id", count
    )
