"""Compute KPIs at grains other than company-month, from feeder level to yearly rollups."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    grouping,
    struct,
    substring,
    when,
    zeroifnull,
)

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.functions import indicators, alias_columns
from gridtally.functions.clock import is_month, month_index, month_start
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import total
from gridtally.operators.joins import union_all
from gridtally.operators.preparation import feeder_months
from gridtally.operators.validation import filter_valid
from gridtally.operators.versions import get_latest_reports
from gridtally.schemas import (
    COMPANY_REGION,
    FACT_GRAIN,
    FEEDER_MART,
    FEEDER_MONTH,
    SUBMISSIONS,
)
from gridtally.sources.binding import conform_to_schema


def feeder_reliability(
    reports: DataFrame, feeders: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute outage totals and reliability indices for every feeder-month from current reports.

    Indices are 0 for months without reports and null for feeders without customers.
    """
    latest_reports = get_latest_reports(
        reports,
        *FEEDER_MONTH,
        "customers_interrupted",
        "reported_duration_min",
        "validation_flag",
    )
    agg_exprs = {
        "outage_events": count("*"),
        "interrupted_customers": F.sum("customers_interrupted"),
        "customer_minutes_interrupted": F.sum(indicators.customer_minutes()),
    }
    outages = (
        filter_valid(latest_reports)
        .groupBy(*FEEDER_MONTH)
        .agg(*alias_columns(**agg_exprs))
    )
    customer_count = when(col("connected_customers") > 0, col("connected_customers"))
    return (
        feeder_months(feeders, period)
        .join(outages, list(FEEDER_MONTH), "left")
        .fillna(0, subset=list(agg_exprs))
        .withColumns(indicators.reliability_indices(customer_count))
    )


def feeder_mart(
    reports: DataFrame,
    submissions: DataFrame,
    feeders: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Compute monthly KPIs per feeder. KPIs are null for feeds missing from ``submissions``."""
    period_submissions = conform_to_schema(submissions, SUBMISSIONS.columns).filter(
        col("month").between(period.first, period.last)
    )
    return (
        feeder_reliability(reports, feeders, period)
        .join(period_submissions, list(FEEDER_MONTH), "left")
        .withColumns(indicators.commercial_ratios())
        .select(*FEEDER_MART.names)
    )


def _aggregate_by_scope(
    df: DataFrame, group_cols: list[str], measures: list[str]
) -> DataFrame:
    """Sum measures at company, region and national level; ``scope`` is a null-safe join key."""
    company_grain = [*group_cols, "region_type", "company_name"]
    levels = {
        "all": grouping("region_type") == 1,
        "region": grouping("company_name") == 1,
    }
    scope = struct(
        first_match(levels, "company").alias("level"), "region_type", "company_name"
    )
    return (
        df.groupingSets([company_grain, company_grain[:-1], group_cols], *company_grain)
        .agg(scope.alias("scope"), *(total(name).alias(name) for name in measures))
        .select(*group_cols, "scope", *measures)
    )


def yearly_kpis(
    outages: DataFrame, commercial: DataFrame, customer_counts: DataFrame
) -> DataFrame:
    """Compute size-weighted yearly KPIs from summed totals, with year-over-year changes."""
    measures = [
        "customer_minutes_interrupted",
        "interrupted_customers",
        "energy_injected_mwh",
        "energy_billed_mwh",
        "revenue_billed_egp_m",
        "revenue_collected_egp_m",
    ]
    facts = union_all([outages, commercial]).withColumn(
        "year", substring("month", 1, 4)
    )
    kpis = {
        "saidi_hours_per_customer": indicators.saidi(),
        "saifi_interruptions_per_customer": indicators.saifi(),
        "total_loss_pct": indicators.total_loss(),
        "collection_efficiency_pct": indicators.collection_efficiency(),
    }
    year_number = when(col("year").rlike(r"\A\d{4}\z"), col("year").try_cast("int"))
    prior_year_window = (
        Window.partitionBy("scope").orderBy(year_number).rangeBetween(-1, -1)
    )

    def compute_yoy_change(name: str) -> Column:
        return when(
            year_number.isNotNull(), col(name) - F.max(name).over(prior_year_window)
        )

    return (
        _aggregate_by_scope(facts, ["year"], measures)
        .join(_aggregate_by_scope(customer_counts, [], ["total_customers"]), "scope")
        .withColumns(kpis)
        .select(
            "year",
            "scope.*",
            *kpis,
            compute_yoy_change("saidi_hours_per_customer").alias("saidi_change"),
            compute_yoy_change("total_loss_pct").alias("loss_change"),
        )
    )


def running_kpis(mart: DataFrame) -> DataFrame:
    """Compute year-to-date and trailing 12-month SAIDI, SAIFI and total loss.

    ``mart`` is the unsplit monthly mart. Losses are weighted by energy, and missing months
    contribute nothing. ``months_covered`` counts how many of the trailing 12 months have data.
    """
    month_ordinal = month_index(month_start("month"))
    base_windows = {
        "year_to_date": Window.partitionBy(*COMPANY_REGION, substring("month", 1, 4)),
        "last_12_months": Window.partitionBy(*COMPANY_REGION),
    }
    kpis = {}
    for label, base_window in base_windows.items():
        window = base_window.orderBy(month_ordinal).rangeBetween(-11, 0)
        injected, billed = (
            F.sum(f"energy_{e}_mwh").over(window) for e in ("injected", "billed")
        )
        kpis |= {
            f"saidi_{label}": zeroifnull(
                F.sum("saidi_hours_per_customer").over(window)
            ),
            f"saifi_{label}": zeroifnull(
                F.sum("saifi_interruptions_per_customer").over(window)
            ),
            f"loss_pct_{label}": indicators.total_loss(injected, billed),
        }
    trailing_window = (
        base_windows["last_12_months"].orderBy(month_ordinal).rangeBetween(-11, 0)
    )
    kpis["months_covered"] = count("*").over(trailing_window)
    return mart.filter(is_month("month")).select(*FACT_GRAIN, *alias_columns(**kpis))
