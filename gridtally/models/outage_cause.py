"""Classify the cause of a trip from its telemetry.

Naive Bayes over binned features suits this well: each cause has its own voltage signature and time
of day, missing values get their own bin, and training is a single count aggregation.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    col,
    exp,
    expr,
    floor,
    from_json,
    get,
    greatest,
    lit,
    log10,
    percentile,
    rint,
    try_divide,
    when,
    zip_with,
)

from gridtally.config import TRAINING_CUTOFF
from gridtally.functions import evaluate_once, alias_columns
from gridtally.functions.clock import timestamp_ntz_lit
from gridtally.functions.labels import determined_cause
from gridtally.functions.numeric import finite_or_null
from gridtally.operators.versions import get_latest_events
from gridtally.sources.workspace import materialize

FeatureSpecs = dict[str, tuple[str, int]]

MIN_CLASS_PERCENT = 1

# Number of equal-width bins per voltage column, excluding the underflow and overflow bins.
_VOLTAGE_BINS = {"voltage_after_kv": 22, "voltage_before_kv": 10}

# For each remaining feature: the SQL expression for its 1-based bin, and the number of bins.
_FEATURE_SPECS = {
    "hour": ("hour(event_start) + 1", 24),
    "quarter": ("quarter(event_start)", 4),
    "breaker": (
        "array_position(array('OPEN', 'CLOSED', 'NO SIGNAL'), breaker_status)",
        3,
    ),
}

# Additive smoothing, so that an unseen (bin, cause) pair does not get zero probability.
_SMOOTHING = 0.5


def _fit_voltage_bins(trips: DataFrame) -> FeatureSpecs:
    """Fit bins to the central 99% of each voltage column, adapting to the network's voltage level.

    Values are rounded to three significant digits to keep the exact-percentile histogram small.
    """

    def percentile_bounds(name: str) -> Column:
        unit = F.pow(
            10.0, floor(log10(greatest(F.abs(finite_or_null(name)), lit(0.01)))) - 2
        )
        return percentile(rint(finite_or_null(name) / unit) * unit, [0.005, 0.995])

    feature_specs = {}
    ranges = trips.agg(*map(percentile_bounds, _VOLTAGE_BINS)).first()
    for (name, n_bins), bounds in zip(_VOLTAGE_BINS.items(), ranges):
        low, high = bounds or (0.0, 1.0)
        bin_expr = f"width_bucket({name}, {low!r}D, {high!r}D, {n_bins}) + 1"
        feature_specs[f"{name}_bin"] = (bin_expr, n_bins + 2)
    return feature_specs


def _with_feature_bins(trips: DataFrame, feature_specs: FeatureSpecs) -> DataFrame:
    """Add a bin column per feature. Missing or unknown values map to bin 0."""
    return trips.withColumns(
        {
            name: expr(f"int(nvl({bin_expr}, 0))")
            for name, (bin_expr, _) in feature_specs.items()
        }
    )


def _array_literal(values: np.ndarray) -> Column:
    """Convert a vector or matrix to a single array literal."""
    schema = "array<" * values.ndim + "double" + ">" * values.ndim
    return from_json(lit(json.dumps(values.tolist())), schema)


def common_causes(trips: DataFrame) -> list[str]:
    """Return the causes that cover at least 1% of trips, so at most 100 rows are collected."""
    is_frequent = col("count") * 100 >= trips.count() * MIN_CLASS_PERCENT
    return sorted(
        row.cause
        for row in trips.groupBy("cause").count().dropna().filter(is_frequent).collect()
    )


@dataclass(frozen=True)
class CauseModel:
    """Naive Bayes classifier with log priors and per-feature log likelihoods by bin and cause."""

    causes: list[str]
    readings: FeatureSpecs
    log_priors: np.ndarray
    log_likelihoods: dict[str, np.ndarray]

    @classmethod
    def fit(cls, trips: DataFrame) -> CauseModel:
        causes = common_causes(trips)
        labelled = trips.filter(col("cause").isin(causes))
        feature_specs = _fit_voltage_bins(labelled) | _FEATURE_SPECS
        bin_counts = (
            _with_feature_bins(labelled, feature_specs)
            .unpivot("cause", list(feature_specs), "reading", "bin")
            .groupBy("reading", "bin", "cause")
            .count()
        )
        counts = {
            name: np.full((n_bins + 1, len(causes)), _SMOOTHING)
            for name, (_, n_bins) in feature_specs.items()
        }
        for feature, bin_index, cause, count in bin_counts.collect():
            counts[feature][bin_index, causes.index(cause)] += count
        log_likelihoods = {
            name: np.log(table / table.sum(axis=0)) for name, table in counts.items()
        }
        return cls(
            causes,
            feature_specs,
            np.log(counts["breaker"].sum(axis=0)),
            log_likelihoods,
        )

    def predict(self, trips: DataFrame) -> DataFrame:
        """Add ``predicted_cause`` and its probability, ``confidence`` (null if no causes exist)."""
        scores = _array_literal(self.log_priors)
        for name, table in self.log_likelihoods.items():
            scores = zip_with(
                scores, get(_array_literal(table), name), lambda x, y: x + y
            )
        max_score = array_max("scores")
        sum_exp = aggregate(
            "scores", lit(0.0), lambda acc, score: acc + exp(score - max_score)
        )
        best_index = array_position("scores", max_score).cast("int") - 1
        return (
            _with_feature_bins(trips, self.readings)
            .select(*trips.columns, evaluate_once(scores=scores))
            .select(
                *trips.columns,
                *alias_columns(
                    predicted_cause=get(
                        lit(self.causes).cast("array<string>"), best_index
                    ),
                    confidence=try_divide(lit(1.0), sum_exp),
                ),
            )
        )


def classify_causes(events: DataFrame, cutoff: datetime = TRAINING_CUTOFF) -> DataFrame:
    """Train on the latest version of events starting before the cutoff, and classify later ones."""
    telemetry_cols = (
        "event_start",
        "breaker_status",
        "voltage_before_kv",
        "voltage_after_kv",
    )
    labelled = events.withColumn("cause", determined_cause("cause"))
    trips = materialize(
        get_latest_events(labelled, "cause", *telemetry_cols), "cause-trips"
    )
    is_train = col("event_start") < timestamp_ntz_lit(cutoff)
    model = CauseModel.fit(trips.filter(is_train))
    actual = when(col("cause").isin(model.causes), col("cause"))
    return model.predict(trips.filter(~is_train)).select(
        "scada_event_id", actual.alias("actual_cause"), "predicted_cause", "confidence"
    )
