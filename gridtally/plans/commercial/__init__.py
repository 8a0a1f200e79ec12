"""Commercial queries for feeder-level energy losses and arrears."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.operators import commercial_audit, losses, outliers, settlement
from gridtally.operators.versions import get_latest_submissions
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.feeds import Feeds


def high_loss_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeders whose losses exceeded the threshold for three or more consecutive months."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return losses.high_loss_streaks(get_latest_submissions(energy=feeds.energy))


def loss_step_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the month of a step increase in a feeder's non-technical loss, a sign of tampering."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return losses.loss_step_changes(get_latest_submissions(energy=feeds.energy))


def loss_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeder-months whose non-technical loss is an outlier within their company."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return outliers.loss_outliers(
        get_latest_submissions(energy=feeds.energy), feeds.feeders
    )


def collection_arrears(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feeder's running unpaid balance and identify months with outstanding bills."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return losses.collection_arrears(get_latest_submissions(billing=feeds.billing))


def revenue_leakage(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute revenue lost to unbilled energy and unpaid bills per company and month."""
    feeds = Feeds.from_parquet(spark, data_dir)
    submissions = get_latest_submissions(energy=feeds.energy, billing=feeds.billing)
    return losses.revenue_leakage(submissions, feeds.feeders, feeds.rates, period)


def commercial_source_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each source row's inclusion count and KPI contribution, or its exclusion reason."""
    tables = kpi_tables(spark, data_dir)
    return commercial_audit.trace_source_rows(
        **tables.feeds.monthly,
        feeders=tables.feeds.feeders,
        fact=tables.commercial_fact,
    )


def incentive_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company's yearly reward or penalty against regulatory SAIDI and loss targets."""
    tables = kpi_tables(spark, data_dir)
    return settlement.incentive_settlement(
        tables.outage_fact,
        tables.commercial_fact,
        tables.feeds.feeders,
        tables.feeds.targets,
    )
