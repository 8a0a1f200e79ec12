"""Confirm outage reports against telemetry, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    explode,
    expr,
    floor,
    sequence,
    unix_date,
)

from gridtally.functions.clock import date_of
from gridtally.operators.joins import semi_join, tagged_union, union_all
from gridtally.operators.validation import (
    filter_valid,
    validate_events,
    validate_reports,
)
from gridtally.schemas import EVENTS, REPORTS, columns
from gridtally.sources.stored_table import BatchId, StoredTable
from gridtally.streaming.job import TableStreamJob

MAX_ARRIVAL_GAP = timedelta(days=7)

# Each row is a report version, or an event version if oms_report_id is null.
_VERSION_SCHEMA = columns(
    """oms_report_id string, scada_event_id string, received_at timestamp_ntz, feeder_id string,
    minutes double"""
)
_PAIR_SCHEMA = columns(
    """oms_report_id string, report_received_at timestamp_ntz, scada_event_id string,
    event_received_at timestamp_ntz, same_feeder boolean, duration_gap_min double"""
)


def _week_bucket(time_col: str) -> Column:
    """Bucket time by ``MAX_ARRIVAL_GAP``, so matches fall in the same or an adjacent bucket."""
    return floor(unix_date(date_of(time_col)) / MAX_ARRIVAL_GAP.days)


class ReportConfirmation(TableStreamJob):
    """Joins each valid report version to the valid versions of its event received within a week.

    A Spark stream-stream join would need either a watermark, which drops matches when batches
    arrive out of order, or unbounded state for both feeds. Instead, versions are stored by arrival
    week and day, and each batch reads only the days within a week of its own arrival dates.
    """

    stream_inputs = (REPORTS, EVENTS)

    def __init__(self, spark: SparkSession, location: str) -> None:
        super().__init__(spark, location)
        self._versions = StoredTable(
            spark,
            f"{location}/versions",
            _VERSION_SCHEMA | {"day": "date"},
            _week_bucket("day"),
            ["day"],
        )
        self._pairs = StoredTable(spark, f"{location}/pairs", _PAIR_SCHEMA)

    def read(self) -> DataFrame:
        return self._pairs.read()

    def _prepare(self, reports_df: DataFrame, events_df: DataFrame) -> DataFrame:
        valid_reports_df = filter_valid(
            validate_reports(reports_df)
        ).withColumnsRenamed(
            {
                "linked_scada_event_id": "scada_event_id",
                "reported_duration_min": "minutes",
            }
        )
        valid_events_df = filter_valid(validate_events(events_df)).withColumnRenamed(
            "duration_min", "minutes"
        )
        return (
            union_all([valid_reports_df, valid_events_df])
            .select(*_VERSION_SCHEMA)
            .dropna(subset="scada_event_id")
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        self._versions.append(
            batch_df.withColumn("day", date_of("received_at")), batch_id
        )
        incoming_df = self._versions.last_rows()

        gap_days = MAX_ARRIVAL_GAP.days
        lookup_day = explode(
            sequence(date_sub("day", gap_days), date_add("day", gap_days))
        ).alias("day")
        lookup_days_df = (
            incoming_df.select("day").distinct().select(lookup_day).distinct()
        )
        week_by_day = dict(
            lookup_days_df.select("day", _week_bucket("day").cast("string")).collect()
        )
        history_df = self._versions.rows_before_last(set(week_by_day.values()))
        candidates_df = semi_join(
            history_df.filter(col("day").isin(list(week_by_day))),
            incoming_df,
            "scada_event_id",
        )
        versions_df = (
            tagged_union({"earlier": candidates_df, "arrived": incoming_df}, "origin")
            .groupBy(*_VERSION_SCHEMA)
            .agg(expr("every(origin = 'arrived') AS is_new"))
        )
        self._pairs.append(_find_new_pairs(versions_df), batch_id)


def _find_new_pairs(versions_df: DataFrame) -> DataFrame:
    """Join deduplicated report and event versions, keeping pairs with at least one new side."""
    reports_df = versions_df.filter("oms_report_id IS NOT NULL").withColumnRenamed(
        "received_at", "report_received_at"
    )
    events_df = versions_df.filter("oms_report_id IS NULL").selectExpr(
        "scada_event_id",
        "received_at AS event_received_at",
        "feeder_id AS event_feeder",
        "minutes AS event_minutes",
        "is_new AS event_is_new",
    )
    week = _week_bucket("event_received_at")
    exploded_events_df = events_df.withColumn(
        "week", explode(sequence(week - 1, week + 1))
    )
    return (
        reports_df.withColumn("week", _week_bucket("report_received_at"))
        .join(exploded_events_df, ["scada_event_id", "week"])
        .filter("is_new OR event_is_new")
        .filter(expr("abs(report_received_at - event_received_at)") <= MAX_ARRIVAL_GAP)
        .withColumns(
            {
                "same_feeder": expr("(feeder_id = event_feeder) IS TRUE"),
                "duration_gap_min": expr("minutes - event_minutes"),
            }
        )
        .select(*_PAIR_SCHEMA)
    )
