"""Tests for exactly-once streaming results with out-of-order data and job restarts."""

from __future__ import annotations

import os
import random
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.errors import StreamingQueryException

from gridtally import cli, schemas
from gridtally.plans.catalog import all_queries
from gridtally.plans.statements import statement
from gridtally.streaming.confirmation import ReportConfirmation
from gridtally.streaming.intake import EventRouter, ReportDeduplicator
from gridtally.streaming.job import TableStreamJob
from gridtally.streaming.landing import read_landing, replay_feed
from gridtally.streaming.reliability import LiveReliability, SaidiAlerts
from gridtally.streaming.trips import FeederStatusBoard, TripBursts, TripWindows
from tests.comparison import assert_same_table, open_database
from tests.hostile_feeds import generate_adversarial_feeds
from tests.records import (
    at,
    make_event,
    make_feeder,
    create_table_df,
    write_feed_file,
    collect_tuples,
    write_data_folder,
)

RECORDS = generate_adversarial_feeds(seed=3)

JOBS = {
    "stream_scada_validation": EventRouter,
    "stream_report_dedup": ReportDeduplicator,
    "stream_reliability_kpis": LiveReliability,
    "stream_saidi_alerts": SaidiAlerts,
    "stream_trip_windows": TripWindows,
    "stream_trip_bursts": TripBursts,
    "stream_feeder_status": FeederStatusBoard,
    "stream_report_confirmation": ReportConfirmation,
}


@pytest.fixture(scope="module")
def whole_feeds(tmp_path_factory) -> str:
    return write_data_folder(tmp_path_factory.mktemp("feeds"), RECORDS)


@pytest.mark.parametrize("name", JOBS)
def test_restarted_job_matches_batch_result(
    spark, tmp_path, whole_feeds, stop_at_commit, name
):
    job_cls = JOBS[name]

    def write_chunk(chunk_index: int) -> None:
        for table in job_cls.stream_inputs:
            shuffled = random.Random(0).sample(RECORDS[table], len(RECORDS[table]))
            write_feed_file(tmp_path, table, shuffled[chunk_index::3])

    def run_new_instance():
        static_dfs = [
            create_table_df(spark, table, RECORDS[table])
            for table in job_cls.static_inputs
        ]
        stream_dfs = [
            read_landing(spark, t, f"{tmp_path}/{t.name}.parquet", 1)
            for t in job_cls.stream_inputs
        ]
        return job_cls(spark, f"{tmp_path}/job", *static_dfs).catch_up(*stream_dfs)

    write_chunk(0)
    write_chunk(1)
    if issubclass(job_cls, TableStreamJob):
        # Alternate the failure point: between table commits, and after a write but before its commit.
        for after_commit in (True, False, True):
            stop_at_commit(after=after_commit)
            with pytest.raises(StreamingQueryException, match="stopped at a commit"):
                run_new_instance()
    else:
        run_new_instance()
    write_chunk(2)

    expected = open_database(whole_feeds).sql(statement(name)).to_arrow_table()
    assert_same_table(
        run_new_instance().select(*expected.column_names).toArrow(), expected
    )


@pytest.mark.parametrize("layout", [2, 12, "company"])
def test_replay_is_independent_of_file_layout(spark, tmp_path, whole_feeds, layout):
    write_feed_file(tmp_path, schemas.FEEDERS, RECORDS[schemas.FEEDERS])
    stored_records = dict(RECORDS)
    for table in (schemas.EVENTS, schemas.REPORTS):
        if layout == "company":
            source_df = spark.read.parquet(f"{whole_feeds}/{table.name}.parquet")
            source_df.write.partitionBy(layout).parquet(
                f"{tmp_path}/{table.name}.parquet"
            )
            # Spark writes an empty partition value as null.
            stored_records[table] = [
                r | {"company_name": r["company_name"] or None}
                for r in stored_records[table]
            ]
        else:
            for part in range(layout):
                write_feed_file(tmp_path, table, RECORDS[table][part::layout])

    def run_query(name: str):
        return all_queries()[name](spark.newSession(), str(tmp_path)).toArrow()

    (tmp_path / "whole").mkdir()
    database = open_database(write_data_folder(tmp_path / "whole", stored_records))
    with ThreadPoolExecutor(4) as pool:
        for name, result in zip(JOBS, pool.map(run_query, JOBS)):
            assert_same_table(result, database.sql(statement(name)).to_arrow_table())


def test_partitioned_landing_folder_is_streamed_in_place(spark, tmp_path, whole_feeds):
    write_feed_file(tmp_path, schemas.FEEDERS, RECORDS[schemas.FEEDERS])
    source_df = spark.read.parquet(f"{whole_feeds}/oms_reports.parquet")
    source_df.write.partitionBy("company").parquet(f"{tmp_path}/oms_reports.parquet")
    output_args = ["--output", f"{tmp_path}/out"]
    cli.main(["stream", str(tmp_path), f"{tmp_path}/job", "reliability", *output_args])
    expected = open_database(whole_feeds).sql(statement("stream_reliability_kpis"))
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/out").toArrow(), expected.to_arrow_table()
    )


def test_late_trip_in_old_file_merges_sessions_across_year_boundary(spark, tmp_path):
    def ingest_and_get_bursts(*start_times: str, file_age_days: int = 0) -> list[tuple]:
        file = write_feed_file(
            tmp_path, schemas.EVENTS, [make_event(start=start) for start in start_times]
        )
        os.utime(file, (0, file.stat().st_mtime - file_age_days * 86_400))
        cli.main(["stream", str(tmp_path), f"{tmp_path}/job", "bursts"])
        return collect_tuples(TripBursts(spark, f"{tmp_path}/job").read())

    initial_starts = [
        "2024-12-31 23:00:00",
        "2024-12-31 23:30:00",
        "2025-01-01 00:30:00",
    ]
    assert ingest_and_get_bursts(*initial_starts, initial_starts[0]) == []
    merged_bursts = ingest_and_get_bursts(
        "2025-01-01", initial_starts[1], file_age_days=30
    )
    assert merged_bursts == [("f1", at("2024-12-31 23:00"), at("2025-01-01 00:30"), 4)]


def test_windows_deduplicate_late_events_without_state_store(spark, tmp_path):
    feeders_df = create_table_df(
        spark, schemas.FEEDERS, [make_feeder("f1"), make_feeder("f2")]
    )
    for rows in (
        [make_event("s1", "f1", "2024-12-31 23:40:00")],
        [make_event("s2", "unregistered")],
        [
            make_event("s1", "f2", "2025-01-01 00:10:00"),
            make_event("s3", "f1", "2025-01-01 00:20:00"),
        ],
    ):
        landing_dir = write_feed_file(tmp_path, schemas.EVENTS, rows).parent
        job = TripWindows(spark, f"{tmp_path}/job", feeders_df)
        (query,) = job.start(read_landing(spark, schemas.EVENTS, str(landing_dir)))
        query.awaitTermination()
        assert query.lastProgress.stateOperators == []
    assert sorted(
        collect_tuples(job.read(), "window_start", "trips", "feeders_tripped")
    ) == [
        (at("2024-12-31 23:00"), 1, 1),
        (at("2024-12-31 23:30"), 2, 2),
        (at("2025-01-01 00:00"), 2, 2),
    ]


def test_job_output_is_readable_while_new_files_arrive(spark, tmp_path):
    landing_dir = write_feed_file(
        tmp_path, schemas.EVENTS, [make_event("newer", start="2025-01-06")]
    ).parent
    job = FeederStatusBoard(spark, f"{tmp_path}/job")
    (query,) = job.start(
        read_landing(spark, schemas.EVENTS, str(landing_dir)), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert collect_tuples(job.read(), "scada_event_id", "rows_seen") == [
            ("newer", 1)
        ]
        write_feed_file(
            tmp_path,
            schemas.EVENTS,
            [make_event("older", received_at=at("2025-04-01"))],
        )
        query.processAllAvailable()
        assert collect_tuples(job.read(), "scada_event_id", "rows_seen") == [
            ("newer", 2)
        ]
    finally:
        query.stop()


def test_replay_runs_multiple_micro_batches_and_preserves_session_config(
    spark, location, whole_feeds
):
    original_conf = spark.conf.getAll
    (query,) = ReportDeduplicator(spark, location).start(
        replay_feed(spark, schemas.REPORTS, whole_feeds)
    )
    query.awaitTermination()
    batch_sizes = [progress.numInputRows for progress in query.recentProgress]
    assert len(batch_sizes) == 3 and sum(batch_sizes) == len(RECORDS[schemas.REPORTS])
    assert spark.conf.getAll == original_conf
