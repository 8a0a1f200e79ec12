"""Derive the records and labels that companies did not submit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    floor,
    lit,
    substring,
    upper,
    when,
)

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.functions import alias_columns
from gridtally.functions.clock import add_minutes, date_of, format_time
from gridtally.functions.labels import format_serial_id
from gridtally.functions.numeric import clamp, display_round, finite_or_null
from gridtally.operators.joins import lookup_join, anti_join
from gridtally.operators.ordering import with_group_position, with_position
from gridtally.operators.versions import get_latest_events

# Bounds that keep estimates plausible when inputs are out of range.
MAX_LOSS_RATE = 0.33
COLLECTION_RATE_RANGE = (0.65, 0.99)
REPAIR_MINUTES_RANGE = (5, 720)

PLANNED_CAUSE = "Planned maintenance"

_SUBMISSION_COLUMNS = ("month", "company_name", "feeder_id", "received_at")


def feeder_months(feeders: DataFrame, period: Period = REPORTING_PERIOD) -> DataFrame:
    """Expand each feeder to one row per ``month`` of the period."""
    return feeders.withColumn("month", explode(lit(period.months)))


def company_months(feeders: DataFrame, period: Period) -> DataFrame:
    """Return one row per company-month, with the company's feeder count as ``feeders_expected``."""
    companies = feeders.groupBy("company_name").agg(
        count("*").alias("feeders_expected")
    )
    return feeder_months(companies, period)


def estimate_energy(
    energy: DataFrame, feeders: DataFrame, rates: DataFrame
) -> DataFrame:
    """Estimate injected energy and technical loss from billed energy and assumed loss rates."""
    loss_rate = finite_or_null("loss_rate")
    capped_rate = when(loss_rate > MAX_LOSS_RATE, MAX_LOSS_RATE).otherwise(loss_rate)
    injected = finite_or_null("energy_billed_mwh") / (1 - capped_rate)
    energy_with_rates = lookup_join(
        energy, rates.select("company_name", "loss_rate"), "company_name"
    )
    return lookup_join(
        energy_with_rates,
        feeders.select("feeder_id", "technical_loss_factor"),
        "feeder_id",
    ).select(
        *_SUBMISSION_COLUMNS,
        *alias_columns(
            energy_injected_mwh=display_round(injected, 2),
            estimated_technical_loss_mwh=display_round(
                injected * finite_or_null("technical_loss_factor"), 2
            ),
        ),
    )


def estimate_revenue(energy: DataFrame, rates: DataFrame) -> DataFrame:
    """Estimate revenue in millions from each company's tariff and assumed collection rate."""
    billed = (
        finite_or_null("energy_billed_mwh")
        * 1000
        * finite_or_null("tariff_egp_kwh")
        / 1_000_000
    )
    collected = billed * clamp(
        finite_or_null("collection_rate"), *COLLECTION_RATE_RANGE
    )
    return lookup_join(energy, rates, "company_name").select(
        *_SUBMISSION_COLUMNS,
        *alias_columns(
            revenue_billed_egp_m=display_round(billed, 3),
            revenue_collected_egp_m=display_round(collected, 3),
        ),
    )


def repair_event_ends(events: DataFrame) -> DataFrame:
    """Impute missing end times, as strings, for validated events with a start and a duration."""
    clamped_minutes = floor(clamp("duration_min", *REPAIR_MINUTES_RANGE))
    return events.filter(
        "event_end IS NULL AND event_start IS NOT NULL AND duration_min IS NOT NULL"
    ).select(
        "scada_event_id",
        "received_at",
        "event_start",
        *alias_columns(
            minutes_used=clamped_minutes,
            adjusted=clamped_minutes != col("duration_min"),
            event_end=format_time(add_minutes("event_start", clamped_minutes)),
        ),
    )


def asset_labels(feeders: DataFrame) -> DataFrame:
    """Assign each feeder a gapless asset ID and a standard label numbered within its company."""
    order_by = ["company_name", "feeder_id"]
    numbered = with_position(feeders.select(*order_by), order_by)
    company_prefix = concat(upper(substring("company_name", 1, 3)), lit("_"))
    return with_group_position(numbered, "company_name", "company_position").select(
        "feeder_id",
        "company_name",
        *alias_columns(
            asset_id=format_serial_id("FDR-", "position", 4),
            feeder_label=format_serial_id(company_prefix, "company_position", 3),
        ),
    )


def draft_outage_reports(
    events: DataFrame, reports: DataFrame, feeders: DataFrame
) -> DataFrame:
    """Generate a numbered draft report for each unreported event on a registered feeder.

    An event is unreported if no version of any report links to it.
    """
    latest_events = get_latest_events(
        events.withColumns(
            {
                "outage_date": date_of("event_start"),
                "reported_duration_min": col("duration_min"),
                "planned_flag": col("cause").eqNullSafe(PLANNED_CAUSE).cast("bigint"),
            }
        ),
        "feeder_id",
        "outage_date",
        "reported_duration_min",
        "planned_flag",
    )
    reported_event_ids = reports.selectExpr("linked_scada_event_id AS scada_event_id")
    drafts = lookup_join(
        anti_join(latest_events, reported_event_ids, "scada_event_id"),
        feeders.select("feeder_id", "company_name", "connected_customers"),
        "feeder_id",
        "inner",
    )
    return with_position(drafts, ["scada_event_id"]).select(
        format_serial_id("OMS-", "position", 8).alias("oms_report_id"),
        col("scada_event_id").alias("linked_scada_event_id"),
        "company_name",
        "feeder_id",
        "connected_customers",
        "outage_date",
        "reported_duration_min",
        "planned_flag",
    )
