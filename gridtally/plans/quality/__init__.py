"""Data integrity and consistency checks for data stewards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally import schemas
from gridtally.config import REPORTING_PERIOD, Period
from gridtally.operators import consistency, sketches, validation
from gridtally.plans.inputs import kpi_tables, publish_to_work_folder
from gridtally.sources.feeds import Feeds


def duplicate_scada_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return trips logged under multiple event IDs, along with the event to keep."""
    return consistency.duplicate_events(kpi_tables(spark, data_dir).events)


def duration_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid events whose timestamps do not match their reported duration."""
    return consistency.duration_conflicts(kpi_tables(spark, data_dir).events)


def customer_count_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each feeder's registered customer count with outage, meter and customer data."""
    tables = kpi_tables(spark, data_dir)
    feeds = tables.feeds
    return consistency.customer_count_consistency(
        feeds.feeders, feeds.customers, tables.reports, feeds.meter
    )


def commercial_records_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write validated submissions and return energy, billing and meter flags per feeder-month."""
    validated_df = validation.validate_submissions(
        kpi_tables(spark, data_dir).submissions
    )
    return publish_to_work_folder(validated_df, schemas.VALIDATED_SUBMISSIONS).select(
        *schemas.FEEDER_MONTH, "energy_flag", "billing_flag", "meter_flag"
    )


def feeder_month_coverage(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Return coverage for every feeder-month, showing missing and duplicate submissions."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return consistency.submission_coverage(
        feeds.feeders, period=period, **feeds.monthly
    )


def submission_timeliness(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Measure each company's submissions received before month close and not revised after it."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return consistency.submission_timeliness(
        feeds.feeders, period=period, **feeds.monthly
    )


def chattering_feeders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find feeders with excessive telemetry events per month using a frequent-items sketch."""
    return sketches.chattering_feeders(Feeds.from_parquet(spark, data_dir).events)
