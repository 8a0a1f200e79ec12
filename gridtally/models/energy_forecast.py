"""Forecast injected energy per feeder.

Energy is modelled as a per-feeder level times a fleet-wide monthly index. A single feeder's history
is too short to estimate seasonality, but pooling across the fleet gives a precise estimate.
Both components are fitted in log space.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    exp,
    expr,
    lit,
    log,
    map_from_arrays,
    max_by,
)

from gridtally.config import FORECAST_PERIOD, Period, month_to_index
from gridtally.functions import alias_columns
from gridtally.functions.clock import is_month, month_index, month_start
from gridtally.functions.numeric import finite_or_null
from gridtally.operators.joins import lookup_join
from gridtally.operators.preparation import feeder_months
from gridtally.schemas import FEEDER_MONTH
from gridtally.sources.workspace import materialize

# Monthly exponential decay of the weights used to estimate a feeder's level.
_DECAY_FACTOR = 0.75


def project_index(index: dict[int, float], month: int) -> float:
    """Project a future month's log index from the latest same calendar month plus yearly growth.

    ``index`` is keyed by month number. If no month matches, the latest value is carried forward.
    """
    same_season = [m for m in index if (month - m) % 12 == 0]
    if not same_season:
        return index[max(index)] if index else 0.0
    yearly_growth = [index[m] - index[m - 12] for m in index if m - 12 in index]
    base_month = max(same_season)
    return index[base_month] + fmean(yearly_growth or [0.0]) * (month - base_month) / 12


def forecast_energy(energy: DataFrame, period: Period = FORECAST_PERIOD) -> DataFrame:
    """Forecast each month in ``period`` from the latest submissions for all earlier months.

    Each row also includes the month's actual value, if any, and the last value before the period.
    """
    observed = materialize(
        energy.filter(is_month("month") & (col("energy_injected_mwh") > 0)).selectExpr(
            *FEEDER_MONTH, "energy_injected_mwh AS actual_mwh"
        ),
        "energy-observations",
    )
    history = observed.filter(col("month") < period.first).withColumns(
        {"number": month_index(month_start("month")), "log_mwh": log("actual_mwh")}
    )
    feeder_window = Window.partitionBy("feeder_id")
    fleet_index = materialize(
        history.withColumn("swing", col("log_mwh") - avg("log_mwh").over(feeder_window))
        .groupBy("number")
        .agg(avg("swing").alias("log_index")),
        "energy-index",
    )
    # Safe to collect: the index has one row per month, regardless of the number of feeders.
    index = dict(fleet_index.collect())
    projected_index = map_from_arrays(
        lit(period.months),
        lit([project_index(index, month_to_index(month)) for month in period.months]),
    )
    levels = (
        lookup_join(history, fleet_index, "number")
        .withColumn(
            "weight",
            F.pow(
                lit(_DECAY_FACTOR), F.max("number").over(feeder_window) - col("number")
            ),
        )
        .groupBy("feeder_id")
        .agg(
            *alias_columns(
                level=expr("sum(weight * (log_mwh - log_index)) / sum(weight)"),
                last_known_mwh=max_by("actual_mwh", "number"),
            )
        )
    )
    forecast = coalesce(
        finite_or_null(exp(col("level") + projected_index[col("month")])),
        "last_known_mwh",
    )
    return (
        feeder_months(levels, period)
        .join(observed.filter(col("month") >= period.first), list(FEEDER_MONTH), "left")
        .select(
            "feeder_id",
            "month",
            "actual_mwh",
            "last_known_mwh",
            forecast.alias("forecast_mwh"),
        )
    )
