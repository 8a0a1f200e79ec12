"""Predict one month ahead whether a feeder's SAIDI will exceed the reliability limit."""

from __future__ import annotations

import math
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    avg,
    col,
    cos,
    count,
    count_if,
    lit,
    log,
    log1p,
    month,
    sin,
    zeroifnull,
)

from gridtally.config import DEFAULT_POLICY, TRAINING_CUTOFF
from gridtally.functions.clock import month_start
from gridtally.functions.numeric import finite_or_null
from gridtally.schemas import REGION_TYPES
from gridtally.sources.workspace import materialize


def _build_features() -> Column:
    """Build the features available at month start: feeder attributes, history and seasonality.

    Historical averages are credibility-weighted by the number of prior months, so a short history
    contributes little and an empty one contributes nothing.
    """
    history_window = (
        Window.partitionBy("feeder_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    n_prior_months = count("*").over(history_window)
    credibility = n_prior_months / (n_prior_months + 3)
    history_metrics = [
        col("breached").cast("int"),
        log1p("saidi_hours_per_customer"),
        log1p("outage_events"),
    ]
    month_angle = month(month_start("month")) * (2 * math.pi / 12)
    log_length = log(finite_or_null("line_length_km"))
    features = [
        credibility,
        *(avg(metric).over(history_window) * credibility for metric in history_metrics),
        sin(month_angle),
        cos(month_angle),
        log("connected_customers"),
        log_length,
        log_length.isNull(),
        *(col("region_type") == region for region in REGION_TYPES),
    ]
    return array(*(zeroifnull(feature.cast("double")) for feature in features))


def predict_breach_risk(
    reliability: DataFrame,
    cutoff: datetime = TRAINING_CUTOFF,
    limit: float = DEFAULT_POLICY.saidi_limit_hours,
) -> DataFrame:
    """Fit a logistic regression to the feeder-months before the cutoff and score the later ones.

    ``reliability`` must contain every feeder-month, with the feeder register's columns. If the
    training data has only one class, the smoothed breach rate is used as the risk for every row.
    """
    examples = materialize(
        reliability.filter("connected_customers > 0")
        .withColumn("breached", col("saidi_hours_per_customer") > limit)
        .select("feeder_id", "month", "breached", _build_features().alias("features")),
        "risk-examples",
    ).withColumns(
        {"features": array_to_vector("features"), "label": col("breached").cast("int")}
    )
    is_train = col("month") < f"{cutoff:%Y-%m}"
    train_df = examples.filter(is_train)
    test_df = examples.filter(~is_train)

    n_train, n_breaches = train_df.agg(count("*"), count_if("breached")).first()
    risk = lit((n_breaches + 1) / (n_train + 2))
    if 0 < n_breaches < n_train:
        test_df = (
            LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df).transform(test_df)
        )
        risk = vector_to_array("probability")[1]
    return test_df.select("feeder_id", "month", "breached", risk.alias("risk"))
