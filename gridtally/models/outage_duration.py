"""Predict the outage duration of a trip.

Log duration is modelled as an intercept plus three additive effects: trip kind, region type and
feeder. Effects are fitted sequentially as mean residuals and shrunk towards zero for small samples.
For log-normal durations the prediction is the median, which minimises the absolute error.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    concat,
    count,
    exp,
    expr,
    lit,
    log,
    rint,
    when,
)

from gridtally.config import DEFAULT_POLICY, TRAINING_CUTOFF
from gridtally.functions.clock import timestamp_ntz_lit
from gridtally.functions.labels import determined_cause
from gridtally.functions.numeric import clamp
from gridtally.operators.joins import lookup_join
from gridtally.operators.validation import IS_VALID
from gridtally.operators.versions import get_latest_events
from gridtally.sources.workspace import materialize

FACTORS = ("kind", "region_type", "feeder_id")

# Shrinkage strength: the number of zero-residual pseudo-observations added to each estimate.
_PRIOR_TRIPS = 5
# Default prediction when there is no training data.
_FALLBACK_MINUTES = 60.0


def build_trip_features(events: DataFrame, feeders: DataFrame) -> DataFrame:
    """Return the latest version of each event with its factors and, if valid, ``actual_min``.

    Events without a start time are dropped. ``kind`` is the trip's cause, falling back to its best
    proxy: the post-trip voltage rounded to whole kilovolts.
    """
    voltage_label = concat(lit(":"), rint("voltage_after_kv").cast("string"))
    enriched = events.withColumns(
        {
            "kind": coalesce(determined_cause("cause"), voltage_label),
            "actual_min": when(expr(IS_VALID), col("duration_min")),
        }
    )
    trips = get_latest_events(
        enriched, "feeder_id", "event_start", "kind", "actual_min"
    )
    regions = feeders.select("feeder_id", "region_type")
    return lookup_join(trips.filter("event_start IS NOT NULL"), regions, "feeder_id")


@dataclass(frozen=True)
class DurationModel:
    """Additive log-duration model with an intercept and an ``effect`` lookup table per factor."""

    level: float
    effects: dict[str, DataFrame]

    @classmethod
    def fit(cls, trips: DataFrame, correlation: float = 0.04) -> DurationModel:
        """Fit the model on all trips with a non-null duration.

        ``correlation`` is the intraclass correlation of trips with the same feeder and kind. Groups
        are weighted by effective sample size, so a chattering relay cannot dominate the fit.
        """
        n_trips = count("*")
        residuals = materialize(
            trips.filter("actual_min IS NOT NULL")
            .groupBy(*FACTORS)
            .agg(
                avg(log("actual_min")).alias("unexplained"),
                (n_trips / (1 + (n_trips - 1) * correlation)).alias("weight"),
            ),
            "duration-cells",
        )
        intercept = residuals.selectExpr(
            "sum(weight * unexplained) / sum(weight)"
        ).first()[0]
        intercept = math.log(_FALLBACK_MINUTES) if intercept is None else intercept

        shrunk_mean = expr(
            f"sum(weight * unexplained) / (sum(weight) + {_PRIOR_TRIPS}) AS effect"
        )
        residuals = residuals.withColumn("unexplained", col("unexplained") - intercept)
        effects = {}
        for factor in FACTORS:
            effects[factor] = materialize(
                residuals.groupBy(factor).agg(shrunk_mean), "duration-effects"
            )
            residuals = (
                lookup_join(residuals, effects[factor], factor)
                .withColumn("unexplained", expr("unexplained - nvl(effect, 0)"))
                .drop("effect")
            )
        return cls(intercept, effects)

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_min``. A missing or unseen factor value has no effect."""
        scored = trips.withColumn("log_minutes", lit(self.level))
        for factor, effects in self.effects.items():
            scored = (
                lookup_join(scored, effects, factor)
                .withColumn("log_minutes", expr("log_minutes + nvl(effect, 0)"))
                .drop("effect")
            )
        minutes = clamp(exp("log_minutes"), 1 / 60, DEFAULT_POLICY.max_duration_min)
        return scored.select(*trips.columns, minutes.alias("predicted_min"))


def predict_durations(
    events: DataFrame, feeders: DataFrame, cutoff: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Train on valid events that start before the cutoff, and predict durations for later ones."""
    trips = materialize(build_trip_features(events, feeders), "duration-trips")
    is_train = col("event_start") < timestamp_ntz_lit(cutoff)
    model = DurationModel.fit(trips.filter(is_train))
    return model.predict(trips.filter(~is_train)).select(
        "scada_event_id", "actual_min", "predicted_min"
    )
