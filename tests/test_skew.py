"""Tests that tasks stay balanced when the data is skewed on one feeder, link or ID.

Broadcast joins are disabled and the AQE thresholds are scaled down with the data, so the plans
match those of a large cluster. Per-task shuffle read counts for each stage come from the event log.
"""

from __future__ import annotations

from collections.abc import Callable

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from gridtally import Feeds, KpiTables, schemas
from gridtally.operators import (
    consistency,
    episodes,
    reconciliation,
    reliability,
    saidi_audit,
)
from gridtally.sources.binding import conform_to_schema
from tests.task_metrics import measured

ROWS, SPLITS = 60_000, 12

# Synthetic feeds: a third of all rows share a hot key, and the rest are distributed evenly.
_START_TIME_EXPR = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, int(id) * 17)"
_COMMON_EXPRS = {
    "feeder_id": "if(hot, 'f0', concat('f', id % 2000))",
    "company_name": "'Alpha'",
    "received_at": "TIMESTAMP_NTZ '2026-01-01'",
}
_EVENT_EXPRS = _COMMON_EXPRS | {
    "scada_event_id": "md5(string(id))",
    "event_start": f"string({_START_TIME_EXPR})",
    "event_end": f"string({_START_TIME_EXPR} + INTERVAL 5 MINUTES)",
    "duration_min": "'5'",
}
_REPORT_EXPRS = _COMMON_EXPRS | {
    "oms_report_id": "md5(string(-id))",
    "linked_scada_event_id": "md5(string(if(hot, 0, id)))",
    "outage_date": f"string(date({_START_TIME_EXPR}))",
    "customers_interrupted": "'10'",
    "reported_duration_min": "'5'",
}


@pytest.fixture
def flooded(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
            "spark.sql.shuffle.partitions": "48",
        }
    )
    base_df = spark.range(ROWS, numPartitions=SPLITS).withColumn(
        "hot", F.expr("id % 3 = 0")
    )
    feeders_df = spark.range(2000).selectExpr(
        "concat('f', id) AS feeder_id",
        "'Alpha' AS company_name",
        "'Urban' AS region_type",
        "100 AS connected_customers",
    )

    def make_skewed_tables(**overrides: str) -> KpiTables:
        def load_table(table: schemas.Table) -> DataFrame:
            if table is schemas.FEEDERS:
                return conform_to_schema(feeders_df, table.columns)
            exprs = (
                _EVENT_EXPRS if table is schemas.EVENTS else _REPORT_EXPRS
            ) | overrides
            df = base_df.selectExpr(
                *(f"{expr} AS {name}" for name, expr in exprs.items())
            )
            return conform_to_schema(df, table.columns)

        return KpiTables(Feeds(spark, load_table))

    return make_skewed_tables


@pytest.fixture
def assert_whole_and_even(spark):
    def check(
        expected_count: int, operator: Callable[..., DataFrame], *inputs
    ) -> DataFrame:
        with measured(spark) as metrics:
            result_df = operator(*inputs)
            # Hash every column so Spark cannot prune a join whose columns are otherwise unused.
            hashed_df = result_df.select(
                spark_partition_id().alias("task"), F.hash("*").alias("row")
            )
            partition_stats = (
                hashed_df.groupBy("task").agg(count("*"), F.max("row")).collect()
            )
        partition_sizes = [row[1] for row in partition_stats]
        assert (
            sum(partition_sizes) == expected_count
            and max(partition_sizes) < expected_count / 8
        )
        assert (
            metrics.largest_fetch < ROWS / 3 / 2
        ), "a task of some stage took half of the flood"
        return result_df

    return check


def test_feeder_join_handles_skewed_feeder(flooded, assert_whole_and_even):
    tables = flooded()
    assert_whole_and_even(
        ROWS, saidi_audit.source_trace, tables.reports, tables.feeds.feeders
    )


def test_outage_episodes_handle_skewed_feeder(flooded, assert_whole_and_even):
    assert_whole_and_even(ROWS, episodes.outage_episodes, flooded().events)


@pytest.mark.parametrize(
    ("link", "unreported"), [("md5('0')", ROWS // 3 - 1), ("NULL", ROWS // 3)]
)
def test_reconciliation_handles_skewed_join_key(
    flooded, assert_whole_and_even, link, unreported
):
    tables = flooded(linked_scada_event_id=f"if(hot, {link}, md5(string(id)))")
    inputs = (tables.reports, tables.events)
    assert_whole_and_even(ROWS + unreported, reconciliation.reconcile, *inputs)


def test_incident_grouping_handles_skewed_incident(flooded, assert_whole_and_even):
    assert_whole_and_even(ROWS, reconciliation.incident_groups, flooded().reports)


def test_duplicate_detection_handles_one_trip_with_many_ids(
    flooded, assert_whole_and_even
):
    tables = flooded(
        event_start=f"if(hot, '2000-01-01', {_EVENT_EXPRS['event_start']})"
    )
    assert_whole_and_even(ROWS // 3 - 1, consistency.duplicate_events, tables.events)


def test_report_matching_handles_many_durations_on_one_feeder_day(
    flooded, assert_whole_and_even
):
    tables = flooded(
        event_start=f"if(hot, '2024-01-01', {_EVENT_EXPRS['event_start']})",
        duration_min="string(5 + id / 1e6)",
        outage_date=f"if(hot, '2024-01-01', {_REPORT_EXPRS['outage_date']})",
        reported_duration_min="string(5 + (id + id % 2 * 2 - 1) / 1e6)",
        oms_report_id=_EVENT_EXPRS["scada_event_id"],
        linked_scada_event_id="''",
    )
    inputs = (tables.reports, tables.events)
    matched_df = assert_whole_and_even(
        ROWS, reconciliation.match_unlinked_reports, *inputs
    )
    stats_df = matched_df.selectExpr(
        "count_if(oms_report_id = scada_event_id)", "max(candidates)"
    )
    assert stats_df.first() == (ROWS, ROWS // 3)


def test_cause_pareto_handles_high_cardinality_in_one_company(
    flooded, assert_whole_and_even
):
    tables = flooded(
        cause="string(100001 + id)",
        linked_scada_event_id=_EVENT_EXPRS["scada_event_id"],
    )
    inputs = (tables.reports, tables.feeds.events, tables.feeds.feeders)
    ranked_df = assert_whole_and_even(ROWS, reliability.cause_pareto, *inputs)
    is_correct = f"position = cause - 100000 AND abs(cumulative_pct - position * 100 / {ROWS}) < 1e-9"
    assert ranked_df.filter(is_correct).count() == ROWS
