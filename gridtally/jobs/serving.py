"""Serving layer for the published mart: SQL views, predefined reports and JSON exports."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from gridtally.operators import reports
from gridtally.schemas import COMMERCIAL_FACT, KPI_MART, OUTAGE_FACT, RANKING, Columns
from gridtally.session import run_concurrently
from gridtally.sources.json_records import read_json_records, write_json_records
from gridtally.sources.outputs import new_outputs

MONTHLY_VIEW = "vw_company_monthly_kpis"
QUALITY_VIEW = "vw_data_quality_summary"
BENCHMARK_VIEW = "vw_company_benchmark"


class CompanyNotFound(LookupError):
    """Raised when the mart has no KPIs for the given company name."""


def register_kpi_views(mart: DataFrame) -> None:
    reports.monthly_kpis(mart).createOrReplaceTempView(MONTHLY_VIEW)
    reports.quality_audit(mart).createOrReplaceTempView(QUALITY_VIEW)


def register_ranking_view(ranking: DataFrame) -> None:
    reports.league_table(ranking).createOrReplaceTempView(BENCHMARK_VIEW)


def run_sql(
    spark: SparkSession, statement: str, parameters: Sequence[object] = ()
) -> DataFrame:
    """Run parameterized SQL on the registered tables and views, binding each ``?`` as a literal."""
    return spark.sql(statement, args=list(parameters))


def company_kpis(
    spark: SparkSession, company: str, must_exist: bool = False
) -> DataFrame:
    """Return a company's KPIs ordered by month. With ``must_exist``, raise if there are none."""
    statement = f"SELECT * FROM {MONTHLY_VIEW} WHERE company_name = ? ORDER BY month"
    kpis = run_sql(spark, statement, [company])
    if must_exist and kpis.isEmpty():
        raise CompanyNotFound(company)
    return kpis


def _get_company_report(
    mart: DataFrame, company: str, must_exist: bool = True
) -> DataFrame:
    register_kpi_views(mart)
    return company_kpis(mart.sparkSession, company, must_exist)


def _make_sorted_report(
    report: Callable[..., DataFrame], *sort_columns: str
) -> Callable[..., DataFrame]:
    return lambda *tables, **parameters: report(*tables, **parameters).orderBy(
        *sort_columns
    )


# Maps each report name to its function and the published tables it reads.
REPORTS = {
    "company_list": (reports.companies, [KPI_MART]),
    "company_kpi_lookup": (_get_company_report, [KPI_MART]),
    "league_table": (reports.league_table, [RANKING]),
    "data_quality_audit": (reports.quality_audit, [KPI_MART]),
    "management_alerts": (reports.alerts, [KPI_MART]),
    "worst_reliability": (reports.worst_reliability, [RANKING]),
    "high_loss_months": (reports.high_loss_months, [KPI_MART]),
    "kpi_lineage": (
        _make_sorted_report(reports.kpi_lineage, "company_name", "month"),
        [KPI_MART, OUTAGE_FACT, COMMERCIAL_FACT],
    ),
    "executive_summary": (
        _make_sorted_report(reports.executive_summary, "company_name"),
        [KPI_MART],
    ),
    "kpi_trend": (
        _make_sorted_report(reports.kpi_trend, "company_name", "month", "metric"),
        [KPI_MART],
    ),
}


def export_reports(mart: DataFrame, ranking: DataFrame, location: str) -> None:
    """Overwrite the five JSON dashboard exports, each in a fixed subfolder of ``location``."""
    exports = {
        "companies": reports.companies(mart),
        "kpis": reports.monthly_kpis(mart),
        "benchmark": reports.league_table(ranking),
        "data-quality": reports.quality_audit(mart),
        "flags": reports.alerts(mart),
    }
    spark = mart.sparkSession
    with new_outputs(spark, location) as staging_path:
        run_concurrently(
            spark,
            lambda name: write_json_records(exports[name], f"{staging_path}/{name}"),
            exports,
        )


def read_export(
    spark: SparkSession, location: str, name: str, schema: Columns
) -> DataFrame:
    """Read one of the current JSON exports as a client would."""
    return read_json_records(spark, schema, f"{location}/{name}")
