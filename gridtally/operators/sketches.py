"""Approximate monitoring metrics computed with mergeable, bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    substring,
    xxhash64,
)

from gridtally.functions import alias_columns
from gridtally.functions.parsing import parse_month
from gridtally.operators.facts import counted_reports
from gridtally.operators.validation import filter_valid

PERCENTILES = (50, 90, 99)

# Length of the yyyy-MM-dd prefix that identifies each time grain.
_GRAIN_LENGTHS = {"day": 10, "month": 7, "year": 4}


def duration_percentiles(events: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate valid events' duration percentiles per company and month, within ``rank_error``."""
    quantiles = percentile_approx(
        "duration_min", [p / 100 for p in PERCENTILES], math.ceil(1 / rank_error)
    )
    return (
        filter_valid(events)
        .groupBy("company_name", "month")
        .agg(
            count("*").alias("events"),
            *(
                quantiles[index].alias(f"p{p}_min")
                for index, p in enumerate(PERCENTILES)
            ),
        )
    )


def affected_feeders(
    reports: DataFrame, feeders: DataFrame, precision_bits: int = 14
) -> DataFrame:
    """Estimate each company's distinct count of feeders with an outage by day, month and year.

    Reports are scanned once into daily HyperLogLog sketches, which are merged for longer periods.
    The default precision has a standard error of 0.8%. IDs are hashed first because the sketch
    ignores empty strings.
    """
    daily_sketches = (
        counted_reports(reports, feeders)
        .groupBy("company_name", "outage_date")
        .agg(
            count("*").alias("reports"),
            hll_sketch_agg(xxhash64("feeder_id"), precision_bits).alias("sketch"),
        )
    )
    date_str = col("outage_date").cast("string")
    periods = (
        struct(*alias_columns(grain=lit(grain), period=substring(date_str, 1, length)))
        for grain, length in _GRAIN_LENGTHS.items()
    )
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("company_name", "grain", "period")
        .agg(
            F.sum("reports").alias("reports"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("affected_feeders"),
        )
    )


def chattering_feeders(raw_events: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find feeders with an estimated ``min_share`` or more of a month's telemetry rows.

    Invalid rows are included. One frequent-items sketch per month avoids an exact count per feeder
    and month. It tracks enough IDs to keep the count error below ``min_share / 10`` of the month's
    rows.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(30 / min_share)
    return (
        raw_events.select(parse_month("event_start").alias("month"), "feeder_id")
        .filter("feeder_id IS NOT NULL")
        .groupBy("month")
        .agg(
            count("month").alias("month_events"),
            expr(f"approx_top_k(feeder_id, {top_k}, {max_items_tracked})").alias(
                "frequent"
            ),
        )
        .filter("month_events > 0")
        .select(
            "month",
            inline("frequent").alias("feeder_id", "estimated_events"),
            "month_events",
        )
        .filter(col("estimated_events") >= col("month_events") * min_share)
    )
