"""Distributed row numbers, ranks and window aggregates for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from gridtally.operators.joins import lookup_join
from gridtally.sources.workspace import materialize


def with_position(
    df: DataFrame, order_by: Sequence[str], output_col: str = "position"
) -> DataFrame:
    """Add consecutive row numbers from 1, sorted by ``order_by``, which must be a unique key.

    Rows are range-partitioned and numbered within each partition. The result is materialized so
    that a retry cannot change the partition boundaries. Each partition is then offset by the row
    count of the preceding ones. The offsets are safe to broadcast: there is one per shuffle
    partition.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {"_block": spark_partition_id(), "_step": monotonically_increasing_id()}
        ),
        "ordered",
    )
    last_position = F.sum("size").over(Window.orderBy("_block"))
    offsets = (
        partitioned.groupBy("_block")
        .agg(count("*").alias("size"), F.max("_step").alias("last_step"))
        .select("_block", (last_position - col("last_step")).alias("_shift"))
    )
    return partitioned.join(broadcast(offsets), "_block").select(
        *df.columns, (col("_step") + col("_shift")).alias(output_col)
    )


def with_group_position(numbered: DataFrame, group: str, output_col: str) -> DataFrame:
    """Derive row numbers that restart at 1 in each group from the global ``position``.

    ``group`` must have been the leading sort column when ``position`` was assigned.
    """
    group_starts = numbered.groupBy(group).agg(F.min("position").alias("_first"))
    group_position = expr("position - _first + 1")
    return (
        lookup_join(numbered, group_starts, group)
        .withColumn(output_col, group_position)
        .drop("_first")
    )


def with_average_rank(
    df: DataFrame,
    value_col: str,
    id_col: str,
    output_col: str,
    group: str | None = None,
) -> DataFrame:
    """Rank non-null values in ascending order, assigning ties the mean of their positions.

    ``id_col`` is part of the range partitioning key, so a large tie is spread across partitions.
    """
    rank_key = [group, value_col] if group else [value_col]
    numbered = with_position(df, [*rank_key, id_col])
    group_numbered = (
        with_group_position(numbered, group, "position") if group else numbered
    )
    ranks = group_numbered.groupBy(*rank_key).agg(
        expr("(min(position) + max(position)) / 2").alias(output_col)
    )
    return lookup_join(numbered.drop("position"), ranks, rank_key)


CUMULATIVE_FRAME = (Window.unboundedPreceding, Window.currentRow)
REVERSE_CUMULATIVE_FRAME = (Window.currentRow, Window.unboundedFollowing)
UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)

# Functions that merge two partial aggregates, either of which may be null.
_COMBINERS = {
    "sum": lambda left, right: coalesce(left + right, left, right),
    "min": least,
    "max": greatest,
}


class WindowAggregate(NamedTuple):
    """The ``sum``, ``min`` or ``max`` of a value over one of the three window frames above."""

    aggregate: str
    value: Column | str
    frame: tuple[int, int]


def with_window_aggregates(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: WindowAggregate,
) -> DataFrame:
    """Add window aggregates over ordered groups of any size; ``order_by`` must leave no ties.

    Rows are range-partitioned, so a large group spans many partitions. Each aggregate is computed
    within the row's partition, then merged with the partial aggregates of the group's other
    partitions, which are reduced to one row each.
    """
    partitioned = materialize(
        df.repartitionByRange(*group, *order_by).withColumns(
            {"_group": struct(*group), "_block": spark_partition_id()}
        ),
        "ordered",
    )
    local_window = Window.partitionBy("_group", "_block").orderBy(*order_by)
    group_window = Window.partitionBy("_group").orderBy("_block")
    partial_aggs = []
    carry_exprs = {}
    result_exprs = {}
    for name, (agg_name, value, (start, end)) in aggregates.items():
        agg_fn = getattr(F, agg_name)
        combine = _COMBINERS[agg_name]
        carry_col = f"_beyond_{name}"
        preceding = agg_fn(carry_col).over(
            group_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        following = agg_fn(carry_col).over(
            group_window.rowsBetween(1, Window.unboundedFollowing)
        )
        partial_aggs.append(agg_fn(value).alias(carry_col))
        carry_exprs[carry_col] = combine(
            when(lit(start < 0), preceding), when(lit(end > 0), following)
        )
        result_exprs[name] = combine(
            agg_fn(value).over(_apply_frame(local_window, start, end)), col(carry_col)
        )

    carry_values = (
        partitioned.groupBy("_group", "_block")
        .agg(*partial_aggs)
        .withColumns(carry_exprs)
    )
    joined = partitioned.join(carry_values, ["_group", "_block"])
    numbered = joined.withColumn("_step", row_number().over(local_window))
    return numbered.withColumns(result_exprs).select(*df.columns, *aggregates)


def _apply_frame(window: WindowSpec, start: int, end: int) -> WindowSpec:
    """Apply a row frame to ``window``.

    Spark recomputes a shrinking frame for every row, so the reverse cumulative frame is rewritten
    as a cumulative frame in descending order.
    """
    if (start, end) == REVERSE_CUMULATIVE_FRAME:
        return window.orderBy(desc("_step")).rowsBetween(*CUMULATIVE_FRAME)
    return window.rowsBetween(start, end)
