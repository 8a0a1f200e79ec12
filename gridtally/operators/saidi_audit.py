"""SAIDI audits: report-level lineage and the impact of duplicates and corrections."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_sub,
    expr,
    isnotnull,
    isnull,
    lead,
    when,
    xxhash64,
    zeroifnull,
)

from gridtally.config import CLOSING_DAY
from gridtally.functions import alias_columns
from gridtally.functions.clock import date_of, month_index, month_key
from gridtally.functions.indicators import customer_minutes, saidi
from gridtally.functions.numeric import total
from gridtally.operators.facts import (
    FEEDER_COMPANY_KEY,
    counted_reports,
    customer_base,
    join_registered_feeders,
    outage_fact,
)
from gridtally.operators.joins import lookup_join
from gridtally.operators.validation import IS_VALID, filter_valid
from gridtally.operators.versions import get_latest_reports, latest
from gridtally.schemas import COMPANY_MONTH, COMPANY_REGION, FACT_GRAIN

# Columns that describe the outage itself, excluding reporting metadata.
_OUTAGE_COLUMNS = (
    *FEEDER_COMPANY_KEY,
    "outage_date",
    "customers_interrupted",
    "reported_duration_min",
    "validation_flag",
)


def source_trace(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return each validated report's contribution to monthly SAIDI, or its exclusion reason."""
    feeder_lookup = lookup_join(feeders, customer_base(feeders), COMPANY_REGION)
    is_valid = expr(IS_VALID)
    is_counted = is_valid & isnotnull("region_type")
    treatment = (
        when(is_counted, "counted")
        .when(is_valid, "unmatched_feeder")
        .otherwise(col("validation_flag"))
    )
    return join_registered_feeders(
        reports, feeder_lookup, "total_customers", how="left"
    ).select(
        "oms_report_id",
        "received_at",
        *COMPANY_MONTH,
        "feeder_id",
        *alias_columns(
            treatment=treatment,
            region_type=when(is_counted, col("region_type")),
            saidi_contribution=when(is_counted, saidi(customer_minutes())),
        ),
    )


def double_counting(reports: DataFrame, feeders: DataFrame) -> DataFrame:
    """Compare monthly SAIDI before and after deduplicating reports.

    Deduplication removes resends, superseded versions and multiple reports of the same outage.
    """
    outages = (
        filter_valid(get_latest_reports(reports, *_OUTAGE_COLUMNS))
        .select(*_OUTAGE_COLUMNS)
        .distinct()
    )
    deduplicated_totals = (
        counted_reports(outages, feeders)
        .groupBy(month_key("outage_date").alias("month"), *COMPANY_REGION)
        .agg(count("*").alias("outages"), F.sum("customer_minutes").alias("minutes"))
    )
    return (
        outage_fact(reports, feeders)
        .join(deduplicated_totals, list(FACT_GRAIN), "left")
        .select(
            *FACT_GRAIN,
            "outage_events",
            *alias_columns(
                distinct_outages=zeroifnull("outages"),
                saidi_reported=saidi(),
                saidi_deduplicated=saidi(zeroifnull("minutes")),
            ),
        )
    )


def restatement(
    reports: DataFrame, feeders: DataFrame, closing_day: int = CLOSING_DAY
) -> DataFrame:
    """Compare each company's monthly SAIDI at month close with its current value.

    Reports are first deduplicated to the latest version between consecutive closes, so each
    report's window partition has at most one row per month, regardless of resends.
    """
    first_close = month_index(date_sub(date_of("received_at"), closing_day - 1))
    history_window = Window.partitionBy(
        xxhash64("oms_report_id"), "oms_report_id"
    ).orderBy("first_close")
    versions = latest(
        reports.withColumn("first_close", first_close),
        ["oms_report_id", "first_close"],
        _OUTAGE_COLUMNS,
    ).withColumn("superseded_by_close", lead("first_close").over(history_window))

    outage_month_close = month_index("outage_date")
    is_latest = isnull("superseded_by_close")
    is_current_at_close = (col("first_close") <= outage_month_close) & (
        is_latest | (col("superseded_by_close") > outage_month_close)
    )

    def sum_customer_minutes(condition: Column) -> Column:
        return total(when(condition, col("customer_minutes")))

    customers = when(col("total_customers") > 0, col("total_customers"))
    return (
        counted_reports(versions.filter(is_current_at_close | is_latest), feeders)
        .groupBy(month_key("outage_date").alias("month"), "company_name")
        .agg(
            *alias_columns(
                reports_at_close=count_if(is_current_at_close),
                reports_final=count_if(is_latest),
                minutes_at_close=sum_customer_minutes(is_current_at_close),
                minutes_final=sum_customer_minutes(is_latest),
            )
        )
        .join(customer_base(feeders, ["company_name"]), "company_name")
        .select(
            *COMPANY_MONTH,
            "reports_at_close",
            "reports_final",
            saidi("minutes_at_close", customers).alias("saidi_at_close"),
            saidi("minutes_final", customers).alias("saidi_final"),
        )
    )
