"""Queries that train models on the feeds and return their predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.models import (
    energy_forecast,
    outage_cause,
    outage_duration,
    outage_risk,
    peer_groups,
    technical_loss,
    theft,
)
from gridtally.operators.rollups import feeder_reliability
from gridtally.operators.versions import get_latest_submissions
from gridtally.plans.inputs import kpi_tables
from gridtally.sources.feeds import Feeds


def technical_loss_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing technical loss factors with a model trained on physical feeder attributes."""
    return technical_loss.impute_loss_factors(
        Feeds.from_parquet(spark, data_dir).feeders
    )


def feeder_peer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster feeders into six peer groups by size and physical attributes for benchmarking."""
    return peer_groups.peer_groups(Feeds.from_parquet(spark, data_dir).feeders)


def outage_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the duration of each recent trip to estimate restoration times."""
    tables = kpi_tables(spark, data_dir)
    return outage_duration.predict_durations(tables.events, tables.feeds.feeders)


def outage_cause_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the cause of each recent trip using only telemetry features."""
    return outage_cause.classify_causes(kpi_tables(spark, data_dir).events)


def feeder_outage_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a feeder's SAIDI exceeds the reliability limit next month."""
    tables = kpi_tables(spark, data_dir)
    return outage_risk.predict_breach_risk(
        feeder_reliability(tables.reports, tables.feeds.feeders)
    )


def feeder_energy_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each feeder's injected energy three months ahead."""
    feeds = Feeds.from_parquet(spark, data_dir)
    return energy_forecast.forecast_energy(get_latest_submissions(energy=feeds.energy))


def theft_suspicion_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feeder's energy theft signals, combined score and inspection priority."""
    feeds = Feeds.from_parquet(spark, data_dir)
    submissions = get_latest_submissions(**feeds.monthly)
    return theft.suspicion_scores(
        theft.theft_signals(submissions, feeds.customers, feeds.feeders)
    )
