"""Reports for managers, the regulator and dashboards."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.jobs import serving
from gridtally.operators import reports
from gridtally.operators.benchmark import company_ranking
from gridtally.operators.facts import outage_fact
from gridtally.operators.joins import enable_exchange_reuse, tagged_union
from gridtally.operators.kpis import monthly_indicators
from gridtally.plans import marts
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.feeds import Feeds
from gridtally.sources.workspace import materialize, create_work_folder


def monthly_kpi_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly reporting SQL view over the published mart."""
    serving.register_kpi_views(marts.kpi_monthly_company(spark, data_dir))
    return spark.table(serving.MONTHLY_VIEW)


def company_kpi_lookup(
    spark: SparkSession, data_dir: str, company: str = "Kesh'tavar Plains"
) -> DataFrame:
    """Query the monthly view for one company, binding its name as a SQL parameter."""
    serving.register_kpi_views(marts.kpi_monthly_company(spark, data_dir))
    return serving.company_kpis(spark, company)


def data_quality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality summary view: mean data quality per company, lowest first."""
    serving.register_kpi_views(kpi_tables(spark, data_dir).mart)
    return spark.table(serving.QUALITY_VIEW)


def league_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark view: companies and their headline KPIs by overall rank."""
    serving.register_ranking_view(kpi_tables(spark, data_dir).ranking)
    return spark.table(serving.BENCHMARK_VIEW)


def company_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the companies that have KPIs, for use in a report picker."""
    tables = kpi_tables(spark, data_dir)
    return reports.companies(tables.outage_fact, tables.commercial_fact)


def management_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-months flagged for data quality, reliability or losses."""
    return reports.alerts(kpi_tables(spark, data_dir).mart)


def worst_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all companies by outage hours per customer over the period, highest first."""
    return reports.worst_reliability(kpi_tables(spark, data_dir).ranking)


def high_loss_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return company-months above the loss threshold, highest loss first."""
    return reports.high_loss_months(kpi_tables(spark, data_dir).mart)


def kpi_lineage(
    spark: SparkSession,
    data_dir: str,
    company: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Trace SAIDI and loss KPIs to their fact totals, optionally filtered by company or month."""
    tables = kpi_tables(spark, data_dir)
    fact_dfs = [
        enable_exchange_reuse(
            reports.filter_by_values(fact_df, company_name=company, month=month)
        )
        for fact_df in (
            outage_fact(tables.reports, tables.feeds.feeders),
            tables.commercial_fact,
        )
    ]
    return reports.kpi_lineage(monthly_indicators(*fact_dfs), *fact_dfs)


def executive_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's three headline KPIs for each company."""
    return reports.executive_summary(kpi_tables(spark, data_dir).indicators)


def kpi_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly SAIDI and total loss time series for the trend chart."""
    return reports.kpi_trend(kpi_tables(spark, data_dir).indicators)


def report_json_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export five reports as JSON records, and read the monthly KPIs back as a client would."""
    export_path = f"{create_work_folder(spark, 'reports')}/exports"
    mart_df = materialize(kpi_tables(spark, data_dir).mart, "mart")
    serving.export_reports(mart_df, company_ranking(mart_df), export_path)
    return serving.read_export(spark, export_path, "kpis", reports.MONTHLY_KPI_COLUMNS)
