"""Shared query helpers for loading input feeds and publishing results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.operators.kpi_tables import KpiTables
from gridtally.schemas import Table
from gridtally.sources.feeds import Feeds
from gridtally.sources.parquet_tables import publish_table
from gridtally.sources.workspace import create_work_folder


def kpi_tables(
    spark: SparkSession,
    data_dir: str,
    unsplit: bool = False,
    period: Period = REPORTING_PERIOD,
) -> KpiTables:
    return KpiTables(
        Feeds.from_parquet(spark, data_dir), period=period, unsplit=unsplit
    )


def publish_to_work_folder(df: DataFrame, table: Table) -> DataFrame:
    """Publish ``df`` as ``table`` in a new work folder and read it back."""
    return publish_table(df, table, create_work_folder(df.sparkSession, table.name))
