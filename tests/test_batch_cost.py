"""Test that a small batch's I/O cost stays roughly constant as synthetic history grows tenfold."""

from __future__ import annotations

from collections.abc import Callable
from datetime import timedelta

import pytest

from gridtally import Feeds, schemas
from gridtally.jobs.current_records import CurrentEvents, CurrentReports
from gridtally.jobs.incremental import IncrementalMart
from gridtally.streaming.confirmation import ReportConfirmation
from gridtally.streaming.landing import read_landing
from gridtally.streaming.reliability import SaidiAlerts
from gridtally.streaming.trips import FeederStatusBoard, TripBursts, TripWindows
from tests.records import (
    Records,
    at,
    make_event,
    make_feeder,
    create_table_df,
    write_feed_file,
    report,
)
from tests.task_metrics import measured

FEEDER_RECORDS = [make_feeder(f"f{n}", customers=10) for n in range(20)]


def make_outage_records(ids: range, start_date: str, num_days: int) -> Records:
    """Build trip events and linked reports spread over ``num_days``, with no ingestion delay."""
    start_times = {
        n: at(start_date) + timedelta(minutes=n * 97 % (num_days * 1440)) for n in ids
    }
    return {
        schemas.EVENTS: [
            make_event(
                f"s{n}", f"f{n % 20 if n % 2 else n}", str(start), received_at=start
            )
            for n, start in start_times.items()
        ],
        schemas.REPORTS: [
            report(f"o{n}", f"f{n % 20}", str(start), link=f"s{n}", received_at=start)
            for n, start in start_times.items()
        ],
    }


def assert_batch_cost_stable(
    spark, process_batch: Callable[[Records], None], history: str = "2025-01-01"
) -> None:
    costs = []
    for history_ids, new_ids in (
        (range(300), range(9000, 9010)),
        (range(300, 3000), range(9010, 9020)),
    ):
        process_batch(make_outage_records(history_ids, history, 15))
        with measured(spark) as metrics:
            process_batch(make_outage_records(new_ids, "2025-01-28", 1))
        costs.append(metrics.rows_read + metrics.rows_written)
    assert 0 < costs[1] <= 1.25 * costs[0] + 60


@pytest.mark.parametrize(
    "kind",
    [TripWindows, TripBursts, FeederStatusBoard, SaidiAlerts, ReportConfirmation],
)
def test_streaming_batch_cost_is_stable(spark, tmp_path, kind):
    static_dfs = [
        create_table_df(spark, table, FEEDER_RECORDS) for table in kind.static_inputs
    ]
    job = kind(spark, f"{tmp_path}/job", *static_dfs)

    def process_batch(records: Records) -> None:
        landing_dirs = {
            t: write_feed_file(tmp_path, t, records[t]).parent
            for t in kind.stream_inputs
        }
        job.catch_up(
            *(
                read_landing(spark, table, str(path))
                for table, path in landing_dirs.items()
            )
        )

    assert_batch_cost_stable(spark, process_batch)


def test_upsert_batch_cost_is_stable(spark, location):
    events = CurrentEvents(spark, f"{location}/a")
    reports = CurrentReports(spark, f"{location}/b")

    def process_batch(records: Records) -> None:
        batch_id = records[schemas.EVENTS][0]["scada_event_id"]
        events.merge(
            create_table_df(spark, schemas.EVENTS, records[schemas.EVENTS]), batch_id
        )
        reports.merge(create_table_df(spark, schemas.REPORTS, records[schemas.REPORTS]))

    assert_batch_cost_stable(spark, process_batch)


def test_incremental_refresh_skips_unaffected_months(spark, tmp_path):
    for table in schemas.KPI_INPUTS:
        write_feed_file(
            tmp_path, table, FEEDER_RECORDS if table is schemas.FEEDERS else []
        )

    def process_batch(records: Records) -> None:
        for table, rows in records.items():
            write_feed_file(tmp_path, table, rows)
        IncrementalMart(spark, f"{tmp_path}/mart").refresh(
            Feeds.from_parquet(spark, str(tmp_path))
        )

    assert_batch_cost_stable(spark, process_batch, history="2024-12-01")
