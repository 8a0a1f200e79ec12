"""End-to-end load jobs: CSV exchange, staging, mart refresh, upserts and upload ingestion."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from gridtally import schemas
from gridtally.jobs import current_records, uploads
from gridtally.jobs.incremental import IncrementalMart
from gridtally.jobs.uploaded_mart import UploadedMart, compare_headline_kpis
from gridtally.session import run_concurrently
from gridtally.sources.arrivals import split_by_arrival_time
from gridtally.sources.csv_files import LOSSLESS_DIALECT
from gridtally.sources.feeds import Feeds
from gridtally.sources.uploads import audit_templates
from gridtally.sources.workspace import scratch_folder, create_work_folder

EARLIER_CLOSE = datetime(2025, 10, 6)


def kpi_incremental_refresh(
    spark: SparkSession, data_dir: str, first_published: datetime = EARLIER_CLOSE
) -> DataFrame:
    """Publish the mart as of an earlier close, then refresh it incrementally with newer data."""
    feeds = Feeds.from_parquet(spark, data_dir)
    mart = IncrementalMart(spark, create_work_folder(spark, "incremental-mart"))
    mart.refresh(feeds, until=first_published)
    mart.refresh(feeds)
    return mart.read()


def scada_events_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the telemetry feed in batches into a table of current events."""
    table = current_records.CurrentEvents(
        spark, create_work_folder(spark, "current-events")
    )
    for batch_index, batch_df in enumerate(
        split_by_arrival_time(Feeds.from_parquet(spark, data_dir).events)
    ):
        table.merge(batch_df, f"backfill-{batch_index}")
    table.settle()
    return table.read()


def oms_reports_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the report feed in batches into a table of current reports and their history."""
    table = current_records.CurrentReports(
        spark, create_work_folder(spark, "current-reports")
    )
    for batch_df in split_by_arrival_time(Feeds.from_parquet(spark, data_dir).reports):
        table.merge(batch_df)
    table.settle()
    return table.read()


def commercial_feeds_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three monthly feeds sequentially into one current row per feeder and month."""
    table = current_records.CurrentSubmissions(
        spark, create_work_folder(spark, "submissions")
    )
    for feed, feed_df in Feeds.from_parquet(spark, data_dir).monthly.items():
        table.merge(feed, feed_df)
    return table.read()


def csv_template_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each uploaded file's header and record structure against its reporting template."""
    return audit_templates(Feeds.from_parquet(spark, data_dir).uploads)


def csv_scada_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest uploaded telemetry files with varying headers into a single typed table."""
    table = uploads.UploadedEvents(spark, create_work_folder(spark, "uploaded-events"))
    table.ingest(Feeds.from_parquet(spark, data_dir).uploads)
    return table.read()


def csv_oms_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append uploaded reports to the validated reports table and summarise it by month and flag."""
    feeds = Feeds.from_parquet(spark, data_dir)
    table = uploads.ReportTable(spark, create_work_folder(spark, "report-table"))
    table.start_from(feeds.reports)
    table.ingest(feeds.uploads)
    return table.summary()


def csv_energy_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge uploaded restatements into the feeder-month energy table and return the result."""
    feeds = Feeds.from_parquet(spark, data_dir)
    table = uploads.EnergyTable(spark, create_work_folder(spark, "energy-table"))
    table.start_from(feeds.energy)
    table.ingest(feeds.uploads)
    return table.read()


def uploads_to_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly KPIs after ingesting all uploads with the headline KPIs before ingestion."""
    feeds = Feeds.from_parquet(spark, data_dir)
    job = UploadedMart(feeds, create_work_folder(spark, "uploaded-mart"))
    return compare_headline_kpis(before=job.publish(), after=job.publish(feeds.uploads))
