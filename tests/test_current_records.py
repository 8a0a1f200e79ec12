"""Test that upserts produce the same table regardless of batching, order, failures and replays."""

from __future__ import annotations

import contextlib
import random

import pytest

from gridtally import schemas
from gridtally.jobs.current_records import (
    CurrentEvents,
    CurrentReports,
    CurrentSubmissions,
)
from gridtally.plans.statements import statement
from tests.comparison import assert_same_table, open_database
from tests.hostile_feeds import generate_adversarial_feeds
from tests.records import create_table_df, write_data_folder

RECORDS = generate_adversarial_feeds(seed=2)


@pytest.fixture(scope="module")
def expected(tmp_path_factory):
    database = open_database(
        write_data_folder(tmp_path_factory.mktemp("feeds"), RECORDS)
    )
    return lambda sql: database.sql(sql).to_arrow_table()


def make_shuffled_batches(spark, table, num_batches=3):
    rows = random.Random(0).sample(RECORDS[table], len(RECORDS[table]))
    return {
        f"part {n}": create_table_df(spark, table, rows[n::num_batches])
        for n in range(num_batches)
    }


def test_event_upsert_handles_month_changes_and_is_idempotent(
    spark, location, expected
):
    batches = make_shuffled_batches(spark, schemas.EVENTS)
    for batch_id in [*reversed(batches), *batches]:
        CurrentEvents(spark, location).merge(batches[batch_id], batch_id)
        if batch_id == "part 2":
            CurrentEvents(spark, location).settle()
    stored_df = CurrentEvents(spark, location).read()
    assert_same_table(stored_df.toArrow(), expected(statement("scada_events_upsert")))


def test_report_upsert_stores_each_superseded_version_once(
    spark, location, expected, stop_at_commit
):
    first_df, interrupted_df, third_df = make_shuffled_batches(
        spark, schemas.REPORTS
    ).values()
    CurrentReports(spark, location).merge(first_df)
    CurrentReports(spark, location).settle()
    stop_at_commit()
    for batch_df in (interrupted_df, third_df, interrupted_df, first_df):
        with contextlib.suppress(InterruptedError):
            CurrentReports(spark, location).merge(batch_df)

    table = CurrentReports(spark, location)
    assert_same_table(table.read().toArrow(), expected(statement("oms_reports_upsert")))
    superseded_sql = f"""
        SELECT DISTINCT * FROM ({statement("oms_reports_validated")})
        QUALIFY received_at < max(received_at) OVER (PARTITION BY oms_report_id)
    """
    assert_same_table(table.history().toArrow(), expected(superseded_sql))


def test_submission_upsert_updates_only_source_feed_columns(spark, location, expected):
    first_energy_df, second_energy_df = make_shuffled_batches(
        spark, schemas.ENERGY, 2
    ).values()
    billing_df, meter_df = (
        create_table_df(spark, t, RECORDS[t]) for t in (schemas.BILLING, schemas.METER)
    )
    table = CurrentSubmissions(spark, location)
    for feed, batch_df in [
        ("energy", second_energy_df),
        ("meter", meter_df),
        ("energy", first_energy_df),
        ("billing", billing_df),
        ("energy", second_energy_df),
    ]:
        table.merge(feed, batch_df)
    assert_same_table(
        table.read().toArrow(), expected(statement("commercial_feeds_upsert"))
    )
