"""Test that the incremental mart matches a full rebuild regardless of when or how rows arrive."""

from __future__ import annotations

import pytest

from gridtally import Feeds, KpiTables, schemas
from gridtally.jobs.incremental import IncrementalMart
from tests.comparison import assert_same_rows
from tests.records import (
    at,
    energy,
    make_event,
    make_feeder,
    write_feed_file,
    report,
    collect_tuples,
    write_data_folder,
)
from tests.worked_example import make_worked_example


def refresh_and_verify_mart(spark, data_dir) -> list[tuple]:
    """Refresh the mart, assert that it matches a full rebuild and return the refreshed keys."""
    feeds = Feeds.from_parquet(spark, str(data_dir))
    mart = IncrementalMart(spark, f"{data_dir}/mart")
    mart.refresh(feeds)
    assert_same_rows(
        collect_tuples(mart.read().drop("refreshed")),
        collect_tuples(KpiTables(feeds).mart),
    )
    return sorted(
        collect_tuples(mart.read().filter("refreshed"), "company_name", "month")
    )


def test_refresh_merges_split_month_exactly_once_after_interruptions(
    spark, tmp_path, stop_at_commit
):
    cutoff = at("2025-03-06")
    records = make_worked_example()
    records[schemas.ENERGY][1]["received_at"] = cutoff
    records[schemas.ENERGY].append(
        energy("2025-02", company_name=None, received_at=cutoff)
    )
    records[schemas.REPORTS] += [
        report(
            "o8",
            "f3",
            "2025-02-01",
            minutes="0",
            company_name="Beta",
            received_at=cutoff,
        ),
        report("o9", "f4", "2025-02-30", company_name="Gamma", received_at=cutoff),
    ]
    feeds = Feeds.from_parquet(spark, write_data_folder(tmp_path, records))
    location = f"{tmp_path}/mart"
    IncrementalMart(spark, location).refresh(feeds, until=cutoff)
    assert set(collect_tuples(IncrementalMart(spark, location).ledger(), "until")) == {
        (cutoff,)
    }

    # Interrupt after the ledger commit, then with one feed uncommitted, then just before the mart commit.
    for commit_number, after_commit in ((1, True), (3, False), (2, False)):
        stop_at_commit(commit_number, after_commit)
        with pytest.raises(InterruptedError):
            IncrementalMart(spark, location).refresh(feeds)
        assert IncrementalMart(spark, location).read().count() == 7

    assert refresh_and_verify_mart(spark, tmp_path) == [
        ("Alpha", "2025-01"),
        ("Beta", "2025-02"),
    ]
    mart = IncrementalMart(spark, location)
    files_before = mart.read().inputFiles()
    mart.refresh(feeds)
    assert mart.read().inputFiles() == files_before


def test_refresh_includes_new_rows_regardless_of_received_at(spark, tmp_path):
    for table, rows in make_worked_example().items():
        write_feed_file(tmp_path, table, rows)
    write_feed_file(
        tmp_path,
        schemas.EVENTS,
        [make_event("from the future", received_at=at("2099-01-01"))],
    )
    assert refresh_and_verify_mart(spark, tmp_path) == []

    late_report = report("lagging", minutes="900", received_at=at("2025-02-01"))
    write_feed_file(tmp_path, schemas.REPORTS, [late_report])
    write_feed_file(
        tmp_path, schemas.EVENTS, [make_event("same second", start="2025-02-01")]
    )
    assert refresh_and_verify_mart(spark, tmp_path) == [
        ("Alpha", "2025-01"),
        ("Alpha", "2025-02"),
    ]

    write_feed_file(tmp_path, schemas.FEEDERS, [make_feeder("f5")])
    assert refresh_and_verify_mart(spark, tmp_path) == []


def test_overwritten_file_is_not_double_counted(spark, tmp_path):
    records = make_worked_example()
    refresh_and_verify_mart(spark, write_data_folder(tmp_path, records))
    records[schemas.REPORTS][0]["customers_interrupted"] = "5"
    assert refresh_and_verify_mart(spark, write_data_folder(tmp_path, records)) == []
