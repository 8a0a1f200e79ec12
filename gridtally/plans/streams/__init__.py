"""Streaming jobs backfilled from the stored feeds. Each returns its output once caught up."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtally.schemas import EVENTS, REPORTS
from gridtally.sources.feeds import Feeds
from gridtally.sources.workspace import create_work_folder
from gridtally.streaming.confirmation import ReportConfirmation
from gridtally.streaming.intake import EventRouter, ReportDeduplicator
from gridtally.streaming.landing import replay_feed
from gridtally.streaming.reliability import LiveReliability, SaidiAlerts
from gridtally.streaming.trips import FeederStatusBoard, TripBursts, TripWindows


def stream_scada_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route each incoming event to the validated table or quarantine and return its destination."""
    job = EventRouter(spark, create_work_folder(spark, "event-router"))
    return job.catch_up(replay_feed(spark, EVENTS, data_dir)).select(
        "scada_event_id",
        "received_at",
        "company_name",
        "feeder_id",
        "validation_flag",
        "month",
        "destination",
    )


def stream_report_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the report stream, dropping copies and resends but keeping corrections."""
    job = ReportDeduplicator(spark, create_work_folder(spark, "report-dedup"))
    return job.catch_up(replay_feed(spark, REPORTS, data_dir))


def stream_reliability_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update monthly SAIDI, SAIFI and CAIDI as reports arrive."""
    feeders_df = Feeds.from_parquet(spark, data_dir).feeders
    job = LiveReliability(
        spark, create_work_folder(spark, "live-reliability"), feeders_df
    )
    return job.catch_up(replay_feed(spark, REPORTS, data_dir))


def stream_saidi_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect when each company's month-to-date SAIDI first exceeds the reliability threshold."""
    feeders_df = Feeds.from_parquet(spark, data_dir).feeders
    job = SaidiAlerts(spark, create_work_folder(spark, "saidi-alerts"), feeders_df)
    return job.catch_up(replay_feed(spark, REPORTS, data_dir))


def stream_trip_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count trips and tripped feeders per company in sliding one-hour windows."""
    feeders_df = Feeds.from_parquet(spark, data_dir).feeders
    job = TripWindows(spark, create_work_folder(spark, "trip-windows"), feeders_df)
    return job.backfill(replay_feed(spark, EVENTS, data_dir))


def stream_trip_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect bursts of three or more trips in quick succession on the same feeder."""
    job = TripBursts(spark, create_work_folder(spark, "trip-bursts"))
    return job.backfill(replay_feed(spark, EVENTS, data_dir))


def stream_feeder_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the latest trip per feeder for the live status board."""
    job = FeederStatusBoard(spark, create_work_folder(spark, "feeder-status"))
    return job.backfill(replay_feed(spark, EVENTS, data_dir))


def stream_report_confirmation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join reports to the telemetry events that confirm them as data arrives on either stream."""
    job = ReportConfirmation(spark, create_work_folder(spark, "report-confirmation"))
    return job.catch_up(
        replay_feed(spark, REPORTS, data_dir), replay_feed(spark, EVENTS, data_dir)
    )
