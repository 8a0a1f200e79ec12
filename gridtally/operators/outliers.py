"""Detect outliers by iterative sigma clipping, so that extreme values cannot mask milder ones."""

from __future__ import annotations

import math
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    greatest,
    least,
    lit,
    sort_array,
    stddev_pop,
    struct,
    when,
)

from gridtally.functions import alias_columns
from gridtally.operators.joins import lookup_join, union_all
from gridtally.operators.losses import non_technical_losses
from gridtally.sources.workspace import materialize

# Relative tolerance that keeps floating-point error from pushing a value out of bounds.
_EPSILON = 1e-12


def sigma_clip(
    df: DataFrame, group_col: str, value_col: str, num_stddevs: float = 3.0
) -> DataFrame:
    """Return the rows removed by sigma clipping, with ``removed_in_round`` and ``direction``.

    Each iteration removes values more than ``num_stddevs`` population standard deviations from the
    mean of the group's remaining values, until nothing more is removed. The remaining values always
    form a single interval, so the input is materialized once and never shuffled: each iteration
    aggregates the in-bounds values of the groups that have not converged and stores one row per
    group.
    """
    values = materialize(df, "clipped-values")
    remaining = values.withColumns({"low": lit(-math.inf), "high": lit(math.inf)})
    in_bounds = col(value_col).between(col("low"), col("high"))
    mean = avg(value_col)
    max_deviation = stddev_pop(value_col) * num_stddevs
    half_width = max_deviation + (F.abs(mean) + max_deviation) * _EPSILON
    statistics = alias_columns(
        low=greatest(F.max("low"), mean - half_width),
        high=least(F.min("high"), mean + half_width),
        smallest=F.min(value_col),
        largest=F.max(value_col),
    )
    iteration_bounds = []
    for iteration in count(1):
        unconverged_groups = (
            remaining.groupBy(group_col)
            .agg(*statistics)
            .filter("smallest < largest AND (smallest < low OR largest > high)")
        )
        bounds = materialize(unconverged_groups, "clipping-pass")
        iteration_bounds.append(
            bounds.withColumn("removed_in_round", lit(iteration).cast("bigint"))
        )
        if bounds.isEmpty():
            break
        remaining = lookup_join(values, bounds, group_col, "inner").filter(in_bounds)

    bounds_history = sort_array(collect_list(struct("removed_in_round", "low", "high")))
    final_bounds = (
        union_all(iteration_bounds)
        .groupBy(group_col)
        .agg(
            *alias_columns(low=F.max("low"), high=F.min("high"), rounds=bounds_history)
        )
    )
    removal_round = F.filter(
        "rounds", lambda x: ~col(value_col).between(x["low"], x["high"])
    )[0]
    direction = when(col(value_col) > col("high"), "high").otherwise("low")
    return (
        lookup_join(values, final_bounds, group_col, "inner")
        .filter(~in_bounds)
        .withColumns(
            {
                "removed_in_round": removal_round["removed_in_round"],
                "direction": direction,
            }
        )
        .select(*df.columns, "removed_in_round", "direction")
    )


def loss_outliers(energy: DataFrame, feeders: DataFrame) -> DataFrame:
    """Find current feeder-months whose non-technical loss is an outlier within their company."""
    feeder_companies = feeders.select("feeder_id", "company_name")
    losses = lookup_join(
        non_technical_losses(energy), feeder_companies, "feeder_id", "inner"
    )
    return sigma_clip(
        losses.select("feeder_id", "month", "company_name", "non_technical_loss_pct"),
        "company_name",
        "non_technical_loss_pct",
    )
