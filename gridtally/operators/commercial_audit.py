"""Trace losses, collection efficiency and meter completeness back to their source rows."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    isnull,
    lit,
    struct,
    when,
    zeroifnull,
)

from gridtally.functions import alias_columns
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import finite_or_null, percent
from gridtally.operators.facts import FEEDER_COMPANY_KEY, join_registered_feeders
from gridtally.operators.joins import lookup_join, tagged_union
from gridtally.schemas import BILLING, ENERGY, FACT_GRAIN, METER

_KEY = ("month", *reversed(FEEDER_COMPANY_KEY))

# The fact column used as the denominator of each feed's KPI.
_BASE_COLUMN_BY_FEED = {
    ENERGY.name: "energy_injected_mwh",
    BILLING.name: "revenue_billed_egp_m",
    METER.name: "expected_meter_reads",
}


def _finite_or_zero(name: str) -> Column:
    return zeroifnull(finite_or_null(col(name).cast("double")))


def _select_by_feed(cols_by_feed: dict[str, Column]) -> Column:
    return coalesce(
        *(when(col("table_name") == feed, c) for feed, c in cols_by_feed.items())
    )


def trace_source_rows(
    energy: DataFrame,
    billing: DataFrame,
    meter: DataFrame,
    feeders: DataFrame,
    fact: DataFrame,
) -> DataFrame:
    """Return each source row's ``treatment`` and contribution to the commercial ``fact``.

    A row counts once per combination with the other feeds' rows for the same feeder-month. This
    join fan-out is derived from row counts and never materialized. For each fact row, a feed's
    ``contribution_pct`` values sum to the total loss, collection efficiency or meter completeness.
    """
    amounts = {
        ENERGY.name: (
            energy,
            _finite_or_zero("energy_injected_mwh")
            - _finite_or_zero("energy_billed_mwh"),
        ),
        BILLING.name: (billing, _finite_or_zero("revenue_collected_egp_m")),
        METER.name: (meter, _finite_or_zero("actual_meter_reads")),
    }
    submissions = tagged_union(
        {
            feed: df.select(*_KEY, "received_at", amount.alias("amount"))
            for feed, (df, amount) in amounts.items()
        },
        "table_name",
    ).withColumn("key", struct(*_KEY))
    row_counts = submissions.groupBy("key").agg(
        *(
            count_if(col("table_name") == feed).alias(feed)
            for feed in _BASE_COLUMN_BY_FEED
        )
    )
    with_region = join_registered_feeders(
        row_counts.select("*", "key.*"), feeders, how="left"
    )
    key_stats = lookup_join(
        with_region,
        fact.select(*FACT_GRAIN, *_BASE_COLUMN_BY_FEED.values()),
        FACT_GRAIN,
    ).drop(*_KEY)

    exclusion_rules = {
        "unmatched_feeder": isnull("region_type"),
        "no_energy_row": (col(ENERGY.name) == 0) | isnull("month"),
    }
    is_counted = first_match(exclusion_rules).isNull()
    sizes = {feed: greatest(feed, lit(1)) for feed in _BASE_COLUMN_BY_FEED}
    fanout = {
        feed: math.prod(n for other, n in sizes.items() if other != feed)
        for feed in sizes
    }
    times_counted = when(is_counted, _select_by_feed(fanout)).otherwise(0)
    denominator = _select_by_feed(
        {feed: col(name).cast("double") for feed, name in _BASE_COLUMN_BY_FEED.items()}
    )
    return lookup_join(submissions, key_stats, "key", "inner").select(
        "table_name",
        *_KEY,
        "received_at",
        *alias_columns(
            treatment=first_match(exclusion_rules, "counted"),
            region_type=when(is_counted, col("region_type")),
            times_counted=times_counted,
            contribution_pct=when(
                is_counted, percent(times_counted * col("amount"), denominator)
            ),
        ),
    )
