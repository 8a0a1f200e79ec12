"""Standard reports built on the monthly mart and the company ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, desc, monotonically_increasing_id

from gridtally.config import DEFAULT_POLICY
from gridtally.functions import alias_columns
from gridtally.functions.indicators import NO_ALERT
from gridtally.functions.numeric import display_round, total
from gridtally.operators.joins import union_all
from gridtally.schemas import (
    COMMERCIAL_RATIOS,
    COMPANY_MONTH,
    COMPANY_REGION,
    FACT_GRAIN,
    KPI_MART,
    RANKING,
    RELIABILITY_INDICES,
)

MONTHLY_KPI_COLUMNS = {
    name: KPI_MART.columns[name]
    for name in (
        *FACT_GRAIN,
        *RELIABILITY_INDICES,
        *COMMERCIAL_RATIOS,
        "data_quality_score_pct",
        "management_flag",
    )
}

QUALITY_MEASURES = (
    "scada_validity_pct",
    "oms_validity_pct",
    "meter_read_completeness_pct",
    "billing_error_rate_pct",
    "data_quality_score_pct",
)

CHARTED_MEASURES = ["saidi_hours_per_customer", "total_loss_pct"]


def filter_by_values(df: DataFrame, **filters: str | None) -> DataFrame:
    """Keep rows whose columns exactly equal the given values, skipping filters set to None."""
    for name, value in filters.items():
        if value is not None:
            df = df.filter(col(name) == value)
    return df


def monthly_kpis(mart: DataFrame) -> DataFrame:
    """Select the monthly KPIs from the mart, omitting the underlying totals."""
    return mart.select(*MONTHLY_KPI_COLUMNS)


def league_table(ranking: DataFrame) -> DataFrame:
    """Return companies ordered by overall rank, with their headline KPIs."""
    return ranking.select(
        *RANKING.order_by,
        "saidi_ytd",
        "saifi_avg",
        "total_loss_pct_avg",
        "non_technical_loss_pct_avg",
        "collection_efficiency_pct_avg",
        "data_quality_score_pct_avg",
        "benchmark_score",
    ).orderBy(*RANKING.order_by)


def quality_audit(mart: DataFrame) -> DataFrame:
    """Average the data quality measures per company, lowest quality score first."""
    return (
        mart.groupBy("company_name")
        .agg(*(avg(name).alias(f"avg_{name}") for name in QUALITY_MEASURES))
        .orderBy("avg_data_quality_score_pct", "company_name")
    )


def companies(*monthly: DataFrame) -> DataFrame:
    """Return the distinct company-region pairs in the mart or its source fact tables."""
    pairs = union_all(df.select(*COMPANY_REGION) for df in monthly)
    return pairs.distinct().orderBy(*COMPANY_REGION)


def alerts(mart: DataFrame) -> DataFrame:
    """Return flagged company-months, oldest first, with the three KPIs that can trigger a flag."""
    return (
        mart.filter(col("management_flag") != NO_ALERT)
        .select(
            "company_name",
            "month",
            "management_flag",
            *CHARTED_MEASURES,
            "data_quality_score_pct",
        )
        .orderBy(*COMPANY_MONTH)
    )


def worst_reliability(ranking: DataFrame) -> DataFrame:
    """Return all companies ordered by SAIDI (outage hours per customer), worst first."""
    return ranking.select(
        *COMPANY_REGION, "saidi_ytd", "total_loss_pct_avg", "data_quality_score_pct_avg"
    ).orderBy(desc("saidi_ytd"), *COMPANY_REGION)


def high_loss_months(
    mart: DataFrame, limit: float = DEFAULT_POLICY.loss_limit_pct
) -> DataFrame:
    """Return company-months with total loss above ``limit``, highest first, regardless of flag."""
    return (
        mart.filter(col("total_loss_pct") > limit)
        .select(
            *COMPANY_MONTH,
            "total_loss_pct",
            "non_technical_loss_pct",
            "management_flag",
        )
        .orderBy(desc("total_loss_pct"), "company_name", "month")
    )


def kpi_lineage(
    mart: DataFrame,
    outages: DataFrame,
    commercial: DataFrame,
    company: str | None = None,
    month: str | None = None,
) -> DataFrame:
    """Join SAIDI and loss to their source totals for company-months present in both fact tables."""
    join_key = ["company_name", "month"]
    outage_cols = ("outage_events", "customer_minutes_interrupted")
    energy_cols = ("energy_injected_mwh", "energy_billed_mwh")
    return (
        filter_by_values(mart, company_name=company, month=month)
        .select(*join_key, *CHARTED_MEASURES)
        .join(outages.select(*join_key, *outage_cols), join_key)
        .join(commercial.select(*join_key, *energy_cols), join_key)
        .select(
            *join_key,
            "saidi_hours_per_customer",
            *outage_cols,
            *energy_cols,
            "total_loss_pct",
        )
    )


def executive_summary(mart: DataFrame, company: str | None = None) -> DataFrame:
    """Compute the three headline KPIs for one company or for each, rounded for display."""
    return (
        filter_by_values(mart, company_name=company)
        .groupBy("company_name")
        .agg(
            *alias_columns(
                saidi_ytd=display_round(total("saidi_hours_per_customer"), 2),
                avg_saifi=display_round(avg("saifi_interruptions_per_customer"), 3),
                avg_loss_pct=display_round(avg("total_loss_pct"), 2),
            )
        )
    )


def kpi_trend(mart: DataFrame, company: str | None = None) -> DataFrame:
    """Unpivot SAIDI and total loss to long format, keeping nulls so that charts show gaps."""
    return filter_by_values(mart, company_name=company).unpivot(
        [*COMPANY_REGION, "month"], CHARTED_MEASURES, "metric", "value"
    )


def unpivot_report(report: DataFrame) -> DataFrame:
    """Unpivot an ordered report to one row per cell, with the source row number as ``position``.

    Reports have at most a few rows per company and month, so a single task can number them.
    """

    def build_stack_args(name: str, dtype: str) -> str:
        number_expr, text_expr = ("NULL", name) if dtype == "string" else (name, "NULL")
        return f"'{name}', double({number_expr}), string({text_expr})"

    stack_args = ", ".join(build_stack_args(*column) for column in report.dtypes)
    numbered = report.coalesce(1).withColumn(
        "position", monotonically_increasing_id() + 1
    )
    return numbered.selectExpr(
        "position",
        f"stack({len(report.columns)}, {stack_args}) AS (column_name, number_value, text_value)",
    )
