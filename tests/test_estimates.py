"""Test sketches against exact results and samples against statistical bounds."""

from __future__ import annotations

import math

import pytest

from gridtally import Feeds, schemas
from gridtally.operators import sampling, sketches
from gridtally.operators.validation import validate_reports
from gridtally.plans import outages, preparation, quality
from gridtally.plans.statements import statement
from tests.comparison import assert_same_rows, open_database
from tests.records import make_feeder, create_table_df, report, collect_tuples


@pytest.fixture(scope="module", params=["delivered", "odd"])
def folder(request, data_root, hostile_folder) -> str:
    return hostile_folder if request.param == "odd" else f"{data_root}/sf0.1"


@pytest.fixture(scope="module")
def database(folder):
    return open_database(folder)


def test_percentiles_are_observed_durations_within_rank_error(spark, folder, database):
    groups = database.sql(f"""
        SELECT company_name, month, list(duration_min) FROM ({statement("scada_events_validated")})
        WHERE validation_flag = 'valid' GROUP BY ALL
    """)
    durations = {row[:2]: row[2] for row in groups.fetchall()}
    estimates = collect_tuples(outages.duration_percentiles_approx(spark, folder))
    assert {row[:3] for row in estimates} == {
        (*key, len(group_values)) for key, group_values in durations.items()
    }
    for company, month, count, *quantiles in estimates:
        values = durations[company, month]
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in values
            assert (
                sum(value < estimate for value in values)
                <= (probability + 0.002) * count
            )
            assert (
                sum(value <= estimate for value in values)
                >= (probability - 0.002) * count
            )


def test_affected_feeders_are_within_five_percent_at_every_grain(
    spark, folder, database
):
    exact_counts = database.sql(f"""
        SELECT company_name, period, count(*), count(DISTINCT feeder_id)
        FROM (
            SELECT *, left(outage_date::VARCHAR, unnest([4, 7, 10])) AS period
            FROM ({statement("counted_reports")})
        )
        GROUP BY ALL
    """)
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    estimates = collect_tuples(outages.affected_feeders_approx(spark, folder))
    assert len(estimates) == len(expected)
    for company, grain, period, report_count, estimate in estimates:
        exact_reports, exact_feeders = expected[company, period]
        assert grain == {4: "year", 7: "month", 10: "day"}[len(period)]
        assert (
            report_count == exact_reports
            and abs(estimate - exact_feeders) <= 0.05 * exact_feeders
        )


def test_feeder_with_empty_id_is_counted(spark):
    reports_df = validate_reports(
        create_table_df(spark, schemas.REPORTS, [report(feeder_id="")])
    )
    estimates_df = sketches.affected_feeders(
        reports_df, create_table_df(spark, schemas.FEEDERS, [make_feeder("")])
    )
    assert collect_tuples(estimates_df, "affected_feeders") == [(1,)] * 3


def test_chattering_feeders_includes_heavy_hitters_and_excludes_infrequent_ids(
    spark, folder, database
):
    exact_counts = database.sql(f"""
        SELECT month, feeder_id, count(*), sum(count(*)) OVER (PARTITION BY month)
        FROM ({statement("scada_events_validated")})
        WHERE month IS NOT NULL AND feeder_id IS NOT NULL GROUP BY month, feeder_id
    """)
    expected = {row[:2]: row[2:] for row in exact_counts.fetchall()}
    estimates = {
        row[:2]: row[2:]
        for row in collect_tuples(quality.chattering_feeders_approx(spark, folder))
    }
    assert {
        key for key, (count, total) in expected.items() if count >= 0.02 * total
    } <= estimates.keys()
    for key, (estimate, total) in estimates.items():
        count, exact_total = expected[key]
        assert (
            total == exact_total
            and count >= 0.01 * total
            and abs(estimate - count) <= 0.005 * total
        )


def test_chattering_feeder_is_detected_when_cardinality_exceeds_sketch_capacity(spark):
    events_df = spark.range(200_000, numPartitions=8).selectExpr(
        "'2025-01-05' AS event_start",
        "if(id < 4000, 'loud', if(id % 101 = 0, 'busy', string(id))) AS feeder_id",
    )
    ((_, feeder_id, estimate, total),) = collect_tuples(
        sketches.chattering_feeders(events_df)
    )
    assert (feeder_id, total) == ("loud", 200_000) and abs(
        estimate - 4000
    ) <= 0.005 * total


def test_audit_sample_is_uniform_across_companies_and_months(spark, folder, database):
    database.register("drawn", preparation.scada_audit_sample(spark, folder).toArrow())
    groups = database.sql(f"""
        SELECT
            count(*), count(d.scada_event_id),
            count(d.scada_event_id) FILTER (
                (d.company_name, d.feeder_id) IS DISTINCT FROM (e.company_name, e.feeder_id)
            )
        FROM ({statement("scada_events_upsert")}) AS e LEFT JOIN drawn AS d USING (scada_event_id)
        GROUP BY GROUPING SETS ((), (e.company_name), (date_trunc('month', received_at)))
    """)
    for population, sample_size, stale_count in groups.fetchall():
        assert (
            abs(sample_size - 0.72 * population) <= 2.5 * math.sqrt(population)
            and not stale_count
        )


def test_customer_sample_meets_feeder_quotas_without_position_bias(
    spark, folder, database
):
    database.register(
        "drawn", preparation.customer_sample_by_quota(spark, folder).toArrow()
    )
    quotas = database.sql("""
        SELECT
            feeder_id, least(greatest(max(connected_customers) // 100, 80), 260) AS quota,
            count(*), least(quota, count(*))
        FROM feeders JOIN customer_master USING (feeder_id) GROUP BY feeder_id
    """)
    sample_sizes_sql = "SELECT feeder_id, quota, listed_customers, count(DISTINCT customer_id) FROM drawn"
    assert_same_rows(
        database.sql(f"{sample_sizes_sql} GROUP BY ALL").fetchall(), quotas.fetchall()
    )

    ((sample_size, mean_position),) = database.sql("""
        SELECT count(*), avg((place - 0.5) / listed_customers)
        FROM (
            SELECT *, row_number() OVER (PARTITION BY feeder_id ORDER BY customer_id) AS place
            FROM customer_master
        )
        JOIN drawn USING (customer_id) WHERE listed_customers > quota
    """).fetchall()
    assert abs(mean_position - 0.5) <= 1.5 / math.sqrt(sample_size)


def test_samples_depend_on_seed_and_not_partitioning(spark, data_root):
    feeds = Feeds.from_parquet(spark, f"{data_root}/sf0.01")
    samplers = [
        (feeds.events, lambda df, seed: sampling.audit_sample(df, seed=seed)),
        (
            feeds.customers,
            lambda df, seed: sampling.customer_sample(df, feeds.feeders, seed),
        ),
        (
            feeds.feeders,
            lambda df, seed: sampling.sample_count(df, "feeder_id", 25, seed),
        ),
    ]
    for df, sampler in samplers:
        sample = set(collect_tuples(sampler(df, 7)))
        assert (
            sample
            == set(collect_tuples(sampler(df.repartition(5), 7)))
            != set(collect_tuples(sampler(df, 8)))
        )


def test_spot_check_returns_exact_sample_size(spark, folder):
    assert (
        len(
            set(
                collect_tuples(
                    preparation.feeder_spot_check(spark, folder, 12), "feeder_id"
                )
            )
        )
        == 12
    )
