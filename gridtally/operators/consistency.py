"""Cross-record and cross-table checks for issues that row-level validation cannot detect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    date_diff,
    explode,
    expr,
    greatest,
    last_day,
    least,
    lit,
    when,
    xxhash64,
)

from gridtally.config import CLOSING_DAY, REPORTING_PERIOD, Period
from gridtally.functions import alias_columns
from gridtally.functions.clock import (
    date_of,
    start_of_day,
    month_start,
    seconds_between,
)
from gridtally.functions.labels import first_match
from gridtally.operators.joins import lookup_join, tagged_union
from gridtally.operators.preparation import company_months, feeder_months
from gridtally.operators.validation import IS_VALID, filter_valid
from gridtally.operators.versions import (
    get_latest_events,
    get_latest_reports,
    get_latest_submissions,
)
from gridtally.schemas import FEEDER_MONTH


def duplicate_events(events: DataFrame) -> DataFrame:
    """Return duplicate events by feeder and start time, each with the id of the event to keep.

    The event to keep is chosen by preferring valid events, then the smallest id.
    """
    dedup_key = ["feeder_id", "event_start"]
    latest_events = (
        get_latest_events(events, *dedup_key, "validation_flag")
        .dropna(subset=dedup_key)
        .withColumn(
            "claim", expr(f"struct(NOT ({IS_VALID}) AS invalid, scada_event_id)")
        )
    )
    duplicate_groups = (
        latest_events.groupBy(xxhash64(*dedup_key), *dedup_key)
        .agg(F.min("claim").alias("kept"), count("*").alias("group_size"))
        .filter("group_size > 1")
        .select(*dedup_key, "kept", "group_size")
    )
    return (
        lookup_join(latest_events, duplicate_groups, dedup_key, "inner")
        .filter("claim <> kept")
        .selectExpr(
            "scada_event_id",
            *dedup_key,
            "kept.scada_event_id AS kept_event_id",
            "group_size",
        )
    )


def duration_conflicts(events: DataFrame, tolerance_seconds: int = 60) -> DataFrame:
    """Return valid events whose timestamps are reversed or do not match the reported duration."""
    elapsed_seconds = seconds_between("event_start", "event_end")
    issues = {
        "end_before_start": elapsed_seconds < 0,
        "duration_mismatch": F.abs(elapsed_seconds - col("duration_min") * 60)
        > tolerance_seconds,
    }
    return (
        filter_valid(events)
        .select(
            "scada_event_id",
            "received_at",
            "company_name",
            "feeder_id",
            "duration_min",
            *alias_columns(elapsed_min=elapsed_seconds / 60, issue=first_match(issues)),
        )
        .dropna(subset="issue")
    )


def customer_count_consistency(
    feeders: DataFrame, customers: DataFrame, reports: DataFrame, meter: DataFrame
) -> DataFrame:
    """Check outage, meter and customer data against each feeder's registered customer count."""
    register = feeders.select("feeder_id", "company_name", "connected_customers")
    outages = get_latest_reports(
        reports, "feeder_id", "customers_interrupted", "validation_flag"
    )
    source_records = tagged_union(
        {
            "outage": filter_valid(outages).selectExpr(
                "feeder_id", "customers_interrupted AS size"
            ),
            "meter": get_latest_submissions(meter=meter).selectExpr(
                "feeder_id", "expected_meter_reads AS size"
            ),
            "listing": customers.filter("active = 1").select("feeder_id"),
        },
        "source",
    )
    count_conditions = {
        "reports_above_connected": "source = 'outage' AND size > connected_customers",
        "meter_months_differing": "source = 'meter' AND size <> connected_customers",
        "active_listed": "source = 'listing'",
    }
    counts_by_feeder = (
        lookup_join(source_records, register.drop("company_name"), "feeder_id", "inner")
        .groupBy("feeder_id")
        .agg(
            *(
                expr(f"count_if({cond}) AS {name}")
                for name, cond in count_conditions.items()
            )
        )
    )
    is_consistent = expr(
        "reports_above_connected = 0 AND meter_months_differing = 0"
        " AND active_listed <= connected_customers"
    )
    return (
        register.join(counts_by_feeder, "feeder_id", "left")
        .fillna(0, subset=list(count_conditions))
        .withColumn("consistent", is_consistent)
    )


def submission_coverage(
    feeders: DataFrame,
    energy: DataFrame,
    billing: DataFrame,
    meter: DataFrame,
    period: Period = REPORTING_PERIOD,
) -> DataFrame:
    """Return per-feed row counts and a coverage ``status`` for every feeder-month."""
    feeds = {"energy": energy, "billing": billing, "meter": meter}
    count_cols = [f"{feed}_rows" for feed in feeds]
    row_counts = (
        tagged_union(
            {feed: df.select(*FEEDER_MONTH) for feed, df in feeds.items()}, "feed"
        )
        .filter(col("month").between(period.first, period.last))
        .groupBy(*FEEDER_MONTH)
        .agg(*(expr(f"count_if(feed = '{feed}') AS {feed}_rows") for feed in feeds))
    )
    status_rules = {
        "missing": least(*count_cols) == 0,
        "repeated": greatest(*count_cols) > 1,
    }
    return (
        feeder_months(feeders.select("feeder_id", "company_name"), period)
        .join(row_counts, list(FEEDER_MONTH), "left")
        .fillna(0, subset=count_cols)
        .select("feeder_id", "month", "company_name", *count_cols)
        .withColumn("status", first_match(status_rules, "complete"))
    )


def submission_timeliness(
    feeders: DataFrame,
    closing_day: int = CLOSING_DAY,
    period: Period = REPORTING_PERIOD,
    **feeds: DataFrame,
) -> DataFrame:
    """Count delivered, on-time and resubmitted feeders per monthly feed, company and month.

    Companies with no submissions are included. A feeder is on time if its first submission arrived
    before the closing deadline, and resubmitted if a later one arrived at or after it.
    ``days_to_complete`` is the number of days from month end until every feeder has been delivered
    at least once, and is null while any feeder is missing.
    """
    month_end = last_day(month_start("month"))
    deadline = start_of_day(date_add(month_end, closing_day))
    first_received = col("first_received")
    last_received = col("last_received")
    arrivals = {
        feed: df.select(*FEEDER_MONTH, "received_at") for feed, df in feeds.items()
    }
    deliveries = (
        tagged_union(arrivals, "feed")
        .filter(col("month").isin(period.months))
        .groupBy("feed", *FEEDER_MONTH)
        .agg(
            *alias_columns(
                first_received=F.min("received_at"), last_received=F.max("received_at")
            )
        )
    )
    key_cols = ["feed", "company_name", "month"]
    counts = {
        "feeders_delivered": count("*"),
        "feeders_on_time": count_if(first_received < deadline),
        "feeders_resubmitted": count_if(
            (last_received > first_received) & (last_received >= deadline)
        ),
    }
    delivery_stats = (
        lookup_join(
            deliveries,
            feeders.select("feeder_id", "company_name"),
            "feeder_id",
            "inner",
        )
        .groupBy(*key_cols)
        .agg(
            *alias_columns(
                **counts,
                days=F.max(date_diff(date_of(first_received), month_end)).cast(
                    "bigint"
                ),
            )
        )
    )
    days_to_complete = when(expr("feeders_delivered = feeders_expected"), col("days"))
    return (
        company_months(feeders, period)
        .withColumn("feed", explode(lit(list(feeds))))
        .join(delivery_stats, key_cols, "left")
        .fillna(0, subset=list(counts))
        .select(
            *key_cols,
            "feeders_expected",
            *counts,
            days_to_complete.alias("days_to_complete"),
        )
    )
