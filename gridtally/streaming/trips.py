"""Streaming jobs over telemetry events: latest trip per feeder, windowed trip counts and bursts."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    every,
    explode,
    floor,
    lit,
    struct,
    unix_date,
    when,
)

from gridtally.functions import alias_columns
from gridtally.functions.clock import add_minutes, date_of, floor_to_minutes, month_key
from gridtally.functions.parsing import parse_time
from gridtally.operators.intervals import merge_intervals
from gridtally.operators.joins import lookup_join, union_all
from gridtally.operators.sieve import mark_keys, sifted
from gridtally.operators.validation import filter_valid, validate_events
from gridtally.operators.versions import latest
from gridtally.schemas import EVENTS, FEEDERS, columns
from gridtally.sources.folded_table import MergeOnReadTable
from gridtally.sources.stored_table import BatchId, StoredTable
from gridtally.streaming.job import KeyedStreamJob, deduplicate_stream

WINDOW_MINUTES, SLIDE_MINUTES = 60, 30
BURST_GAP = timedelta(minutes=30)
BURST_MIN_TRIPS = 3

_STATUS_BOARD_SCHEMA = columns(
    """feeder_id string, scada_event_id string, event_start timestamp_ntz, event_end timestamp_ntz,
    breaker_status string, validation_flag string, rows_seen bigint"""
)
_WINDOW_KEY_SCHEMA = columns("company_name string, window_start timestamp_ntz")
_WINDOW_COUNT_SCHEMA = _WINDOW_KEY_SCHEMA | columns(
    "window_end timestamp_ntz, trips bigint, feeders_tripped bigint"
)
_TRIP_SCHEMA = columns(
    "company_name string, slot timestamp_ntz, scada_event_id string, feeder_id string, day int"
)
_RUN_SCHEMA = columns(
    "feeder_id string, start timestamp_ntz, end timestamp_ntz, weight bigint"
)

_DAYS_PER_PARTITION = 32

# Each trip expands to four aggregation entries, so tasks are sized by row count, not file size.
_TRIPS_PER_TASK = 100_000


def _epoch_day(timestamp_col: str) -> Column:
    return unix_date(date_of(timestamp_col))


class FeederStatusBoard(KeyedStreamJob):
    """Track the latest trip per feeder, keeping one state row each and emitting only updates."""

    stream_inputs = (EVENTS,)
    _output_mode = "update"

    def __init__(self, spark: SparkSession, location: str) -> None:
        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest(df, ["feeder_id"], order="rows_seen")

        status_table = MergeOnReadTable(
            spark,
            f"{location}/board",
            _STATUS_BOARD_SCHEMA,
            ["feeder_id"],
            get_latest_records,
        )
        super().__init__(spark, location, status_table)

    def _prepare(self, events: DataFrame) -> DataFrame:
        order_cols = ("event_start", "received_at", "scada_event_id")
        trip = struct(*order_cols, "event_end", "breaker_status", "validation_flag")
        return (
            validate_events(events)
            .dropna(subset=["feeder_id", "event_start"])
            .groupBy("feeder_id")
            .agg(*alias_columns(trip=F.max(trip), rows_seen=count("*")))
            .select("feeder_id", "trip.*", "rows_seen")
        )


class TripWindows(KeyedStreamJob):
    """Maintain exact distinct counts of trips and tripped feeders per company and sliding window.

    Trips are stored by day. Each micro-batch is compared with the stored trips in the same windows,
    and only trips and feeders new to a window increment its counts. Spark's state store would need
    four entries per trip, each looked up individually and retained indefinitely.
    """

    stream_inputs = (EVENTS,)
    static_inputs = (FEEDERS,)

    def __init__(self, spark: SparkSession, location: str, feeders: DataFrame) -> None:
        month = month_key("window_start")
        path = f"{location}/counts"
        counts_table = MergeOnReadTable(
            spark,
            path,
            _WINDOW_COUNT_SCHEMA,
            list(_WINDOW_KEY_SCHEMA),
            self._changes,
            month,
        )
        super().__init__(spark, location, counts_table)
        partition_expr = floor(col("day") / _DAYS_PER_PARTITION)
        self._trips = StoredTable(
            spark, f"{location}/trips", _TRIP_SCHEMA, partition_expr, ["day"]
        )
        self._owners = feeders.select("feeder_id", "company_name")

    def _prepare(self, events: DataFrame) -> DataFrame:
        slot = floor_to_minutes("event_start", SLIDE_MINUTES).alias("slot")
        return filter_valid(validate_events(events)).select(
            "scada_event_id", "feeder_id", slot
        )

    def _apply(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        enriched_df = lookup_join(batch_df, self._owners, "feeder_id", "inner")
        self._trips.append(enriched_df.withColumn("day", _epoch_day("slot")), batch_id)
        if self._trips.last_partitions and not self._table.has_applied(batch_id):
            self._table.add(self._changes(self._newcomers()), batch_id)

    def _last_trips_in_context(self) -> DataFrame:
        """Return the last batch's trips, flagged ``arrived``, and earlier trips in their windows."""
        batch_df = self._trips.last_rows()
        join_keys = ["company_name", "slot"]
        offsets = range(SLIDE_MINUTES - WINDOW_MINUTES, WINDOW_MINUTES, SLIDE_MINUTES)
        nearby_slot = explode(
            array(*(add_minutes("slot", offset) for offset in offsets))
        )
        nearby_slots_df = (
            batch_df.select(join_keys).distinct().withColumn("slot", nearby_slot)
        )
        days = [
            day
            for (day,) in nearby_slots_df.select(_epoch_day("slot"))
            .distinct()
            .collect()
        ]
        stored_df = self._trips.rows_before_last(
            {str(day // _DAYS_PER_PARTITION) for day in days}
        )
        stored_df = stored_df.filter(col("day").isin(days))

        dfs_by_flag = {
            True: batch_df,
            False: sifted(stored_df, mark_keys(nearby_slots_df, join_keys), join_keys),
        }
        trips = union_all(
            df.withColumn("arrived", lit(flag)) for flag, df in dfs_by_flag.items()
        )
        num_partitions = batch_df.union(stored_df).count() // _TRIPS_PER_TASK + 1
        return trips.repartition(
            max(num_partitions, self._spark.sparkContext.defaultParallelism)
        )

    def _newcomers(self) -> DataFrame:
        """Return one row per trip and per feeder that first appeared in a window in the last batch."""
        window_starts = (
            add_minutes("slot", -offset)
            for offset in range(0, WINDOW_MINUTES, SLIDE_MINUTES)
        )
        return (
            self._last_trips_in_context()
            .withColumn("window_start", explode(array(*window_starts)))
            .selectExpr(
                *_WINDOW_KEY_SCHEMA,
                "arrived",
                "inline(array((scada_event_id AS member, true AS is_trip),"
                " (feeder_id AS member, false AS is_trip)))",
            )
            .dropna(subset="member")
            .groupBy(*_WINDOW_KEY_SCHEMA, "member", "is_trip")
            .agg(every("arrived").alias("is_new"))
            .filter("is_new")
            .selectExpr(
                *_WINDOW_KEY_SCHEMA,
                "int(is_trip) AS trips",
                "int(NOT is_trip) AS feeders_tripped",
            )
        )

    def _changes(self, df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*_WINDOW_KEY_SCHEMA)
            .agg(
                *alias_columns(
                    trips=F.sum("trips"), feeders_tripped=F.sum("feeders_tripped")
                )
            )
            .withColumn("window_end", add_minutes("window_start", WINDOW_MINUTES))
        )


class TripBursts(KeyedStreamJob):
    """Detect bursts of trips on a feeder, where consecutive trips start at most 30 minutes apart.

    Each deduplicated trip is added as a single-trip run and runs are then merged, so a late-arriving
    trip can extend a burst or merge two. After compaction, bursts and runs below the minimum trip
    count are stored in separate partitions.
    """

    stream_inputs = (EVENTS,)

    def __init__(self, spark: SparkSession, location: str) -> None:
        def merge_runs(runs: DataFrame) -> DataFrame:
            return merge_intervals(runs, "feeder_id", BURST_GAP)

        partition_expr = when(col("weight") >= BURST_MIN_TRIPS, "bursts").otherwise(
            "short"
        )
        runs_table = MergeOnReadTable(
            spark,
            f"{location}/runs",
            _RUN_SCHEMA,
            ["feeder_id"],
            merge_runs,
            partition_expr,
        )
        super().__init__(spark, location, runs_table)

    def read(self) -> DataFrame:
        bursts = super().read().filter(col("weight") >= BURST_MIN_TRIPS)
        return bursts.toDF("feeder_id", "first_start", "last_start", "trips")

    def _prepare(self, events: DataFrame) -> DataFrame:
        trips = events.select(
            "feeder_id", parse_time("event_start").alias("start")
        ).dropna()
        return deduplicate_stream(trips).selectExpr("*", "start AS end", "1L AS weight")
