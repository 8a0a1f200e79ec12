"""Derive continuous outage episodes and availability metrics from telemetry."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    date_add,
    date_diff,
    dayofmonth,
    explode,
    expr,
    greatest,
    inline,
    last_day,
    least,
    lit,
    row_number,
    sequence,
    struct,
    try_divide,
    when,
)

from gridtally.config import REPORTING_PERIOD, Period
from gridtally.functions import alias_columns
from gridtally.functions.clock import (
    date_of,
    start_of_day,
    month_key,
    month_start,
    seconds_between,
)
from gridtally.functions.numeric import total
from gridtally.operators.facts import customer_base
from gridtally.operators.intervals import merge_intervals
from gridtally.operators.joins import lookup_join
from gridtally.operators.preparation import feeder_months
from gridtally.operators.validation import filter_valid
from gridtally.operators.versions import get_latest_events
from gridtally.schemas import COMPANY_REGION, FACT_GRAIN, FEEDER_MONTH

MAX_TRIP_DURATION = timedelta(hours=24)
MAX_MOMENTARY_DURATION = timedelta(minutes=5)
SECONDS_PER_DAY = 86_400


def outage_episodes(events: DataFrame) -> DataFrame:
    """Merge each feeder's overlapping or adjacent trips into continuous outage episodes.

    Only the latest version of each event is used, and only if it is valid.
    """
    latest_events = get_latest_events(
        events, "feeder_id", "event_start", "event_end", "validation_flag"
    )
    trips = (
        filter_valid(latest_events)
        .selectExpr(
            "feeder_id", "event_start AS start", "event_end AS end", "1 AS weight"
        )
        .filter("feeder_id IS NOT NULL AND end > start")
        .filter(col("end") <= col("start") + MAX_TRIP_DURATION)
    )
    return merge_intervals(trips, "feeder_id", longest=MAX_TRIP_DURATION).select(
        "feeder_id",
        *alias_columns(
            episode_start=col("start"),
            episode_end=col("end"),
            event_count=col("weight"),
            seconds_since_previous=seconds_between("previous_end", "start"),
        ),
    )


def momentary_interruptions(
    episodes: DataFrame,
    feeders: DataFrame,
    max_duration: timedelta = MAX_MOMENTARY_DURATION,
) -> DataFrame:
    """Compute momentary interruptions per customer (MAIFI) by episode start month."""
    is_momentary = col("episode_end") <= col("episode_start") + max_duration
    customers = col("connected_customers")
    register = feeders.select("feeder_id", *COMPANY_REGION, customers)
    counts = {
        "momentary_episodes": count_if(is_momentary),
        "sustained_episodes": count_if(~is_momentary),
        "momentary_customer_interruptions": total(when(is_momentary, customers)),
    }
    maifi = try_divide("momentary_customer_interruptions", "total_customers")
    return (
        lookup_join(episodes, register, "feeder_id", "inner")
        .groupBy(month_key("episode_start").alias("month"), *COMPANY_REGION)
        .agg(*alias_columns(**counts))
        .join(customer_base(feeders), list(COMPANY_REGION))
        .select(*FACT_GRAIN, *counts, "total_customers")
        .withColumn("maifi_interruptions_per_customer", maifi)
    )


def _split_episodes_by_day(episodes: DataFrame) -> DataFrame:
    """Split episodes at midnight into non-empty segments with ``day``, ``start`` and ``end``."""
    first_day = date_of("episode_start")
    day_offsets = sequence(lit(0), date_diff(date_of("episode_end"), first_day))
    return (
        episodes.withColumn("days_in", explode(day_offsets))
        .withColumn("day", date_add(first_day, "days_in"))
        .withColumns(
            {
                "start": greatest("episode_start", start_of_day("day")),
                "end": least("episode_end", start_of_day(date_add("day", 1))),
            }
        )
        .filter("start < end")
    )


def feeder_availability(
    episodes: DataFrame, feeders: DataFrame, period: Period = REPORTING_PERIOD
) -> DataFrame:
    """Compute the percentage of each month that each registered feeder was in service."""
    outages = (
        _split_episodes_by_day(episodes)
        .groupBy(month_key("day").alias("month"), "feeder_id")
        .agg(
            count_if(col("days_in") == 0).alias("episodes_started"),
            F.sum(seconds_between("start", "end")).alias("outage_seconds"),
        )
    )
    month_seconds = dayofmonth(last_day(month_start("month"))) * SECONDS_PER_DAY
    return (
        feeder_months(feeders.select("feeder_id", "company_name"), period)
        .join(outages, list(FEEDER_MONTH), "left")
        .select(
            "feeder_id", "month", "company_name", "episodes_started", "outage_seconds"
        )
        .fillna(0)
        .withColumn(
            "availability_pct", (1 - col("outage_seconds") / month_seconds) * 100
        )
    )


def peak_concurrent_outages(episodes: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return each company's monthly peak of concurrent feeder outages and when it first occurred.

    Start and end deltas are netted per timestamp, then accumulated in time order. Episodes are
    split at midnight, so each day starts from zero and its window partition holds at most one row
    per second. Few deltas share a timestamp, so netting uses a sort rather than a hash aggregate.
    """

    def build_delta(time_col: str, sign: int) -> Column:
        customers = col("connected_customers") * sign
        return struct(
            *alias_columns(moment=col(time_col), feeders=lit(sign), customers=customers)
        )

    register = feeders.select("feeder_id", "company_name", "connected_customers")
    timestamp_window = Window.partitionBy("moment", "company_name", "day").orderBy(
        "moment"
    )
    net_deltas = {
        name: F.sum(name).over(timestamp_window) for name in ("feeders", "customers")
    }
    day_window = Window.partitionBy("day", "company_name")
    running_window = day_window.orderBy("moment")
    state_cols = alias_columns(
        peak_feeders_out=F.sum("feeders").over(running_window),
        peak_at=col("moment"),
        customers_exposed=F.sum("customers").over(running_window),
    )
    return (
        _split_episodes_by_day(lookup_join(episodes, register, "feeder_id", "inner"))
        .select(
            "company_name",
            "day",
            inline(array(build_delta("start", 1), build_delta("end", -1))),
        )
        .withColumns({**net_deltas, "place": row_number().over(timestamp_window)})
        .filter("place = 1")
        .withColumn("state", struct(*state_cols))
        .withColumn("daily_peak", F.max("state.peak_feeders_out").over(day_window))
        .filter("state.peak_feeders_out = daily_peak")
        .groupBy("company_name", month_key("day").alias("month"))
        .agg(expr("min_by(state, struct(-state.peak_feeders_out, moment)) AS peak"))
        .select("company_name", "month", "peak.*")
    )
