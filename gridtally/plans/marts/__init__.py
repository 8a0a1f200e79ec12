"""Queries that build validated records, monthly facts, KPI marts and rankings from raw feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally import schemas
from gridtally.config import REPORTING_PERIOD, Period
from gridtally.operators import benchmark, facts, frontier, rollups
from gridtally.operators.versions import get_latest_submissions
from gridtally.plans.inputs import kpi_tables, publish_to_work_folder


def scada_events_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all telemetry events, parsed and flagged, laid out for reads by month and company."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir).events, schemas.VALIDATED_EVENTS
    )


def oms_reports_validated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish all outage reports, parsed and flagged, laid out for reads by month and company."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir).reports, schemas.VALIDATED_REPORTS
    )


def source_validity_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute validation pass rates for events and reports per company and month."""
    return kpi_tables(spark, data_dir).validity


def company_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the feeder register's companies and regions as a dimension with surrogate keys."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir).companies, schemas.COMPANIES
    )


def customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers and feeders per company and region, for use as KPI denominators."""
    return facts.customer_base(kpi_tables(spark, data_dir).feeds.feeders)


def fact_monthly_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish valid outage report totals per company and month, with the customer base."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir).outage_fact, schemas.OUTAGE_FACT
    )


def fact_monthly_commercial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish energy, revenue and metering totals per company and month."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir).commercial_fact, schemas.COMMERCIAL_FACT
    )


def kpi_monthly_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the monthly mart: reliability, losses, collection, data quality, management flag."""
    return publish_to_work_folder(kpi_tables(spark, data_dir).mart, schemas.KPI_MART)


def kpi_monthly_unsplit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart with one row per month, even if the energy feed omits or repeats feeders."""
    return kpi_tables(spark, data_dir, unsplit=True).mart


def company_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each company's full-period KPIs, ranked on five measures and overall."""
    return publish_to_work_folder(kpi_tables(spark, data_dir).ranking, schemas.RANKING)


def yearly_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up yearly KPIs by company, by region type and nationally, with year-over-year change."""
    tables = kpi_tables(spark, data_dir)
    customer_counts = facts.customer_base(tables.feeds.feeders)
    return rollups.yearly_kpis(
        tables.outage_fact, tables.commercial_fact, customer_counts
    )


def running_year_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute year-to-date and rolling 12-month SAIDI, SAIFI and loss for each month."""
    return rollups.running_kpis(kpi_tables(spark, data_dir, unsplit=True).indicators)


def feeder_monthly_kpis(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Publish monthly KPIs per feeder from the latest reports and submissions."""
    return publish_to_work_folder(
        kpi_tables(spark, data_dir, period=period).feeder_mart, schemas.FEEDER_MART
    )


def feeder_benchmark(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Rank all feeders using the same method as the company benchmark."""
    return benchmark.feeder_ranking(
        kpi_tables(spark, data_dir, period=period).feeder_mart
    )


def feeder_efficiency_frontier(
    spark: SparkSession, data_dir: str, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Score each feeder's reliability and losses against its region type's efficiency frontier."""
    tables = kpi_tables(spark, data_dir)
    energy = get_latest_submissions(energy=tables.feeds.energy)
    return frontier.feeder_efficiency(
        rollups.feeder_mart(tables.reports, energy, tables.feeds.feeders, period)
    )
