"""Merge overlapping time intervals without sorting a key's full history in a single task."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, last, lead, lit, trunc, when, xxhash64

from gridtally.functions import alias_columns
from gridtally.functions.clock import date_of, start_of_day


def _merge_within_months(
    intervals: DataFrame, key: str, max_gap: timedelta
) -> DataFrame:
    """Merge intervals as in :func:`merge_intervals`, but only within the same start month.

    Intervals with the same start are pre-aggregated, so a window partition holds at most one row
    per second of the month, even for a hot key.
    """
    preaggregated = (
        intervals.groupBy(key, "start")
        .agg(F.max("end").alias("end"), F.sum("weight").alias("weight"))
        .withColumns(
            {
                "block": trunc(date_of("start"), "month"),
                "previous_end": lit(None).cast("timestamp_ntz"),
            }
        )
    )
    return _merge_within_blocks(preaggregated, key, max_gap)


def merge_intervals(
    intervals: DataFrame,
    key: str,
    max_gap: timedelta = timedelta(0),
    longest: timedelta | None = None,
) -> DataFrame:
    """Merge each key's intervals into runs, combining those at most ``max_gap`` apart.

    The input has the key, ``start``, ``end`` and ``weight``. The result has the same columns, with
    weights summed, plus ``previous_end``, the end of the key's previous run.

    The first pass merges within each month, and a second pass merges across months. If given,
    ``longest`` must be an upper bound on interval duration. A run then skips the second pass if it
    cannot overlap intervals from earlier months and is not the last in its month.
    """
    output_cols = (key, "start", "end", "weight", "previous_end")
    monthly_runs = _merge_within_months(intervals, key, max_gap)

    def merge_across_months(runs: DataFrame) -> DataFrame:
        return _merge_within_blocks(
            runs.withColumn("block", lit(0)), key, max_gap
        ).select(*output_cols)

    if longest is None:
        return merge_across_months(monthly_runs)
    no_prior_month_overlap = (
        col("previous_end") >= start_of_day("block") + longest
    ).eqNullSafe(True)
    is_final = no_prior_month_overlap & ~col("ends_block")
    return (
        monthly_runs.filter(is_final)
        .select(*output_cols)
        .union(merge_across_months(monthly_runs.filter(~is_final)))
    )


def _merge_within_blocks(
    intervals: DataFrame, key: str, max_gap: timedelta
) -> DataFrame:
    """Merge intervals within each key and block (gaps and islands).

    A new run begins when an interval starts more than ``max_gap`` after all earlier ones end. Run
    aggregates are computed with running windows and taken from the run's last row. Grouping by run
    instead would hold all of a task's runs in memory, in addition to the sort.
    """
    block_window = Window.partitionBy("group_hash", key, "block").orderBy("start")
    running_window = block_window.rowsBetween(Window.unboundedPreceding, 0)
    max_prior_end = F.max("end").over(
        block_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_run_start = col("reach").isNull() | (col("start") > col("reach") + max_gap)

    def get_at_run_start(value: Column) -> Column:
        return last(when(col("opens"), value), ignorenulls=True).over(running_window)

    return (
        intervals.withColumn("group_hash", xxhash64(key, "block"))
        .withColumns(
            {
                "reach": greatest(max_prior_end, "previous_end"),
                "total": F.sum("weight").over(running_window),
            }
        )
        .withColumn("opens", is_run_start)
        .select(
            key,
            "block",
            *alias_columns(
                run_start=get_at_run_start(col("start")),
                run_end=greatest("end", "reach"),
                run_weight=col("total")
                - get_at_run_start(col("total") - col("weight")),
                previous_end=get_at_run_start(col("reach")),
                next_opens=lead("opens").over(block_window),
            ),
        )
        .filter("next_opens IS NOT FALSE")
        .selectExpr(
            key,
            "block",
            *(f"run_{name} AS {name}" for name in ("start", "end", "weight")),
            "previous_end",
            "next_opens IS NULL AS ends_block",
        )
    )
