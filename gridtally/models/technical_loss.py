"""Impute the technical loss factor for feeders with no measured value."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, coalesce, col, covar_pop, expr, lit, when

from gridtally.functions import alias_columns
from gridtally.functions.labels import first_match
from gridtally.functions.numeric import finite_or_null

FEEDER_FEATURES = ("connected_customers", "line_length_km", "transformer_count")


def fit_least_squares(
    train_df: DataFrame, target: str, features: tuple[str, ...]
) -> Column:
    """Fit ordinary least squares with an intercept and return the prediction expression.

    The normal equations are solved from means and covariances computed in a single pass.
    Collinear features get the minimum-norm fit. Without training rows the prediction is null.
    """
    columns = (*features, target)
    means, covariances = train_df.agg(
        array(*map(avg, columns)),
        array(*(covar_pop(feature, name) for feature in features for name in columns)),
    ).first()
    if means[-1] is None:
        return lit(None).cast("double")

    cov_matrix = np.reshape(covariances, (len(features), len(columns)))
    scale = np.sqrt(cov_matrix.diagonal())
    scale[scale == 0] = 1
    correlations = cov_matrix[:, :-1] / np.outer(scale, scale)
    slopes = (
        np.linalg.lstsq(correlations, cov_matrix[:, -1] / scale, rcond=1e-12)[0] / scale
    )
    terms = (
        (col(feature) - mean) * float(slope)
        for feature, mean, slope in zip(features, means, slopes)
    )
    return sum(terms, lit(means[-1]))


def impute_loss_factors(feeders: DataFrame) -> DataFrame:
    """Predict each feeder's loss factor from its attributes and use it to fill missing values."""
    cleaned = feeders.withColumns(
        {
            name: finite_or_null(name)
            for name in ("line_length_km", "technical_loss_factor")
        }
    )
    has_features = expr(
        "connected_customers > 0 AND line_length_km IS NOT NULL AND transformer_count IS NOT NULL"
    )
    measured = col("technical_loss_factor")
    fitted = fit_least_squares(
        cleaned.filter(has_features & measured.isNotNull()),
        "technical_loss_factor",
        FEEDER_FEATURES,
    )
    predicted = when(has_features, fitted)
    return cleaned.select(
        "feeder_id",
        *alias_columns(
            predicted_factor=predicted,
            filled_factor=coalesce(measured, predicted),
            source=first_match(
                {"survey": measured.isNotNull(), "model": predicted.isNotNull()}, "none"
            ),
        ),
    )
