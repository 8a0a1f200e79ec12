"""Current versions of records in feeds that keep every delivery.

The latest ``received_at`` wins. It is picked by an aggregate rather than a window, so that copies
collapse in the task that reads them and a flood of resends never meets in one place.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, max_by, struct, xxhash64

from gridtally import schemas
from gridtally.functions import alias_columns
from gridtally.functions.numeric import finite_or_null
from gridtally.operators.joins import union_all
from gridtally.schemas import FEEDER_MONTH, Columns

# The monthly feeds and the measures that each one owns.
SUBMITTED_MEASURES = {
    "energy": schemas.ENERGY_MEASURES,
    "billing": schemas.BILLING_MEASURES,
    "meter": schemas.METER_MEASURES,
}


def latest(
    rows: DataFrame,
    key: Sequence[str],
    columns: Sequence[str] | None = None,
    order: Column | str = "received_at",
    **aggregates: Column,
) -> DataFrame:
    """One row per key, with ``columns`` (all by default) from the last delivery by ``order``.

    A row whose ``order`` is null never wins. Keyword arguments add aggregates over all the key's
    rows. Rows with text are aggregated by sorting, which the key's hash speeds up: ids with a
    common prefix are slow to compare.
    """
    if columns is None:
        columns = [name for name in rows.columns if name not in (*key, *aggregates)]
    return (
        rows.groupBy(xxhash64(*key), *key)
        .agg(
            max_by(struct(*columns), order).alias("_latest"),
            *alias_columns(**aggregates),
        )
        .select(*key, "_latest.*", *aggregates)
    )


def get_latest_events(events: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each event's latest version."""
    return latest(events, schemas.EVENTS.key, columns)


def get_latest_reports(reports: DataFrame, *columns: str) -> DataFrame:
    """The named columns of each report's latest version."""
    return latest(reports, schemas.REPORTS.key, columns)


def nullify_non_finite(measures: Columns) -> list[Column | str]:
    """The measures under their own names, with NaN and the infinities as null."""
    return [
        finite_or_null(name).alias(name) if kind == "double" else name
        for name, kind in measures.items()
    ]


def as_submissions(feed: str, deliveries: DataFrame) -> DataFrame:
    """A monthly feed as its share of the merged table: key, measures and ``<feed>_received_at``."""
    return deliveries.select(
        *FEEDER_MONTH,
        *nullify_non_finite(SUBMITTED_MEASURES[feed]),
        col("received_at").alias(f"{feed}_received_at"),
    )


def merge_submissions(submissions: DataFrame) -> DataFrame:
    """One row per feeder-month, in which each feed's columns come from its own latest delivery.

    Merging is associative and idempotent, so already merged rows can be merged again with new ones.
    """
    present = submissions.columns
    deciding = {
        name: f"{feed}_received_at"
        for feed, measures in SUBMITTED_MEASURES.items()
        for name in (*measures, f"{feed}_received_at")
    }
    return submissions.groupBy(*FEEDER_MONTH).agg(
        *(
            expr(f"max_by({name}, {deciding[name]}) AS {name}")
            for name in schemas.SUBMISSIONS.columns
            if name in deciding and name in present
        )
    )


def get_latest_submissions(**feeds: DataFrame) -> DataFrame:
    """The current figures per feeder-month of any of ``energy``, ``billing`` and ``meter``.

    The feeds are stacked and grouped once, which replaces a shuffle per feed and two outer joins.
    """
    return merge_submissions(
        union_all([as_submissions(*entry) for entry in feeds.items()])
    )
