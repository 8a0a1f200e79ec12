"""Test the KPI tables against hand-calculated values and business rule edge cases."""

from __future__ import annotations

import pytest

from gridtally import KpiTables, Policy, schemas
from gridtally.operators import reports
from gridtally.operators.validation import validate_events, validate_reports
from gridtally.sources.workspace import materialize
from tests.comparison import assert_same_rows, assert_same_sequence
from tests.records import (
    billing,
    energy,
    make_event,
    make_feeder,
    create_feeds,
    create_table_df,
    meter,
    report,
    collect_tuples,
)
from tests.worked_example import make_worked_example

# Values are ordered by company (Alpha, Beta, Gamma), then month (January, February).
EXPECTED_MART = {
    "outage_events": [2, 1, 1, 1, 1, None],
    "interrupted_customers": [500, 400, 200, 0, 500, None],
    "customer_minutes_interrupted": [24000, 48000, 288000, 0, 45000, None],
    "planned_events": [1, 0, 0, 0, 0, None],
    "complaints_count": [4, 8, 5, 0, 9, None],
    "total_customers": [1000, 1000, 2000, 2000, 500, 500],
    "revenue_billed_egp_m": [10, 10, 20, 20, 5, 0],
    "saidi_hours_per_customer": [0.4, 0.8, 2.4, 0, 1.5, None],
    "saifi_interruptions_per_customer": [0.5, 0.4, 0.1, 0, 1, None],
    "caidi_minutes_per_interruption": [48, 120, 1440, None, 90, None],
    "total_loss_pct": [10, 20, 20, 12.5, 25, 20],
    "technical_loss_pct": [6, 6, 8, 8, 10, 10],
    "non_technical_loss_pct": [4, 14, 12, 4.5, 15, 10],
    "collection_efficiency_pct": [95, 90, 95, 90, 80, None],
    "meter_read_completeness_pct": [98, 100, 90, 95, 80, 90],
    "billing_error_rate_pct": [1, 1, 2, 2, 5, None],
    "scada_validity_pct": [100, 100, 100, 100, 50, None],
    "oms_validity_pct": [100, 100, 100, 100, 50, None],
    "data_quality_score_pct": [99.35, 99.85, 97.2, 98.45, 64.25, 22.5],
    "management_flag": [
        "OK",
        "High losses",
        "Reliability concern",
        "OK",
        "Data quality risk",
        "Data quality risk",
    ],
}

EXPECTED_RANKING = [
    ("Alpha", "Urban", 1.2, 0.45, 84, 15, 9, 92.5, 99, 99.6, 1, 1, 2, 1.5, 1, 1.3, 1),
    (
        "Beta",
        "Mixed",
        2.4,
        0.05,
        1440,
        16.25,
        8.25,
        92.5,
        92.5,
        97.825,
        3,
        2,
        1,
        1.5,
        2,
        1.9,
        2,
    ),
    ("Gamma", "Rural", 1.5, 1, 90, 22.5, 12.5, 80, 85, 43.375, 2, 3, 3, 3, 3, 2.8, 3),
]


@pytest.fixture(scope="module")
def tables(spark) -> KpiTables:
    feeds = create_feeds(spark, make_worked_example())
    return KpiTables(feeds, store=lambda df, table: materialize(df, table.name))


def test_mart_matches_worked_example(tables):
    actual = collect_tuples(
        tables.mart.orderBy("company_name", "month"), *EXPECTED_MART
    )
    assert_same_sequence(actual, zip(*EXPECTED_MART.values()))


def test_ranking_matches_worked_example(tables):
    assert_same_sequence(
        collect_tuples(tables.ranking.orderBy("company_name")), EXPECTED_RANKING
    )


def test_tables_match_declared_schemas(tables):
    for table in schemas.MART_TABLES:
        assert tables[table].dtypes == list(table.columns.items())


def test_reports_follow_documented_sort_order(tables):
    def collect_keys(df, *columns):
        return [" ".join(row) for row in collect_tuples(df, "company_name", *columns)]

    assert collect_keys(reports.companies(tables.mart)) == ["Alpha", "Beta", "Gamma"]
    assert collect_keys(reports.league_table(tables.ranking)) == [
        "Alpha",
        "Beta",
        "Gamma",
    ]
    assert collect_keys(reports.quality_audit(tables.mart)) == [
        "Gamma",
        "Beta",
        "Alpha",
    ]
    assert collect_keys(reports.worst_reliability(tables.ranking)) == [
        "Beta",
        "Gamma",
        "Alpha",
    ]
    alert_keys = ["Beta 2025-01", "Gamma 2025-01", "Alpha 2025-02", "Gamma 2025-02"]
    assert collect_keys(reports.alerts(tables.mart), "month") == alert_keys
    high_loss_keys = ["Gamma 2025-01", "Alpha 2025-02", "Beta 2025-01", "Gamma 2025-02"]
    assert (
        collect_keys(reports.high_loss_months(tables.mart), "month") == high_loss_keys
    )
    assert (
        collect_keys(reports.high_loss_months(tables.mart, limit=20), "month")
        == high_loss_keys[:1]
    )


def test_reports_filter_by_company(tables):
    assert collect_tuples(reports.executive_summary(tables.mart, "Beta")) == [
        ("Beta", 2.4, 0.05, 16.25)
    ]
    assert_same_rows(
        collect_tuples(
            reports.kpi_trend(tables.mart, "Gamma").filter("month = '2025-02'"),
            "metric",
            "value",
        ),
        [("saidi_hours_per_customer", None), ("total_loss_pct", 20.0)],
    )

    def collect_lineage(month):
        fact_dfs = (tables.outage_fact, tables.commercial_fact)
        return collect_tuples(
            reports.kpi_lineage(tables.mart, *fact_dfs, company="Gamma", month=month)
        )

    assert collect_lineage("2025-01") == [
        ("Gamma", "2025-01", 1.5, 1, 45000, 500, 375, 25)
    ]
    assert collect_lineage("2025-02") == []


def test_event_validation_assigns_first_matching_flag(spark):
    cases = [
        (make_event(start=None, end=None, minutes="1441"), "missing_end_time", None),
        (make_event(start=None, minutes="1441"), "duration_above_24h", None),
        (make_event(start=None, minutes="0"), "negative_or_zero_duration", None),
        (make_event(start=None, minutes="NaN"), "missing_duration", None),
        (make_event(start="2025-02-30"), "missing_start_time", None),
        (make_event(minutes="1440", end="2020-01-01"), "valid", "2025-01"),
    ]
    events_df = create_table_df(spark, schemas.EVENTS, [case[0] for case in cases])
    assert collect_tuples(validate_events(events_df), "validation_flag", "month") == [
        c[1:] for c in cases
    ]
    strict_df = validate_events(events_df, Policy(max_duration_min=720))
    assert collect_tuples(strict_df, "validation_flag")[-1] == ("duration_above_24h",)


def test_report_validation_assigns_first_matching_flag(spark):
    cases = [
        (report(day=None, customers="-1", minutes="1441"), "duration_above_24h"),
        (report(day=None, customers="-1", minutes="0"), "invalid_duration"),
        (report(day=None, customers="-1"), "invalid_customer_count"),
        (report(customers="12.5"), "invalid_customer_count"),
        (report(day=None), "missing_outage_date"),
        (report(customers="0", minutes="1440"), "valid"),
    ]
    validated_df = validate_reports(
        create_table_df(spark, schemas.REPORTS, [case[0] for case in cases])
    )
    assert collect_tuples(validated_df, "validation_flag") == [
        case[1:] for case in cases
    ]


def test_duplicate_report_is_counted_and_company_mismatch_affects_only_validity(spark):
    records = make_worked_example()
    records[schemas.REPORTS] += [
        records[schemas.REPORTS][0],
        report("o8", "f1", company_name="Gamma"),
    ]
    january_df = KpiTables(create_feeds(spark, records)).mart.filter(
        "month = '2025-01'"
    )
    assert_same_rows(
        collect_tuples(
            january_df, "company_name", "saidi_hours_per_customer", "oms_validity_pct"
        ),
        [("Alpha", 0.7, 100.0), ("Beta", 2.4, 100.0), ("Gamma", 1.5, 200 / 3)],
    )


@pytest.mark.parametrize(
    ("unsplit", "expected"),
    [(False, [(1000, 0.4, None), (600, None, 10.0)]), (True, [(1000, 0.4, 10.0)])],
)
def test_missing_energy_row_splits_month_unless_unsplit_is_set(
    spark, unsplit, expected
):
    records = make_worked_example()
    del records[schemas.ENERGY][1]
    monthly_df = KpiTables(create_feeds(spark, records), unsplit=unsplit).indicators
    alpha_df = reports.filter_by_values(
        monthly_df, company_name="Alpha", month="2025-01"
    )
    metric_columns = ("total_customers", "saidi_hours_per_customer", "total_loss_pct")
    assert_same_rows(collect_tuples(alpha_df, *metric_columns), expected)


def test_company_without_outages_ranks_first_on_saidi_across_years(spark):
    records = make_worked_example()
    del records[schemas.REPORTS][5]
    records[schemas.REPORTS][2]["outage_date"] = "2026-02-03"
    ranking_df = KpiTables(create_feeds(spark, records)).ranking
    assert_same_rows(
        collect_tuples(
            ranking_df, "company_name", "saidi_ytd", "saidi_ytd_rank", "saifi_avg"
        ),
        [
            ("Gamma", 0.0, 1.0, None),
            ("Alpha", 1.2, 2.0, 0.45),
            ("Beta", 2.4, 3.0, 0.05),
        ],
    )


def test_extreme_counts_in_invalid_reports_do_not_overflow_sums(spark):
    invalid_report = report(
        customers=str(2**63 - 1), minutes="0", complaints_count=2**63 - 1
    )
    records = {
        schemas.FEEDERS: [make_feeder()],
        schemas.REPORTS: [report(), invalid_report, invalid_report],
    }
    fact_df = KpiTables(create_feeds(spark, records)).outage_fact
    assert collect_tuples(fact_df, "outage_events", "interrupted_customers") == [
        (1, 100)
    ]


def test_duplicate_submissions_multiply_totals_without_join_explosion(spark):
    copies = 2000
    records = {
        schemas.FEEDERS: [make_feeder(customers=1)],
        schemas.ENERGY: [energy(figures=(0.0, 1.0, None))] * copies,
        schemas.BILLING: [billing()] * copies,
        schemas.METER: [meter()] * copies,
    }
    monthly_df = KpiTables(create_feeds(spark, records)).indicators
    metric_columns = (
        "total_customers",
        "energy_billed_mwh",
        "billing_error_count",
        "total_loss_pct",
    )
    assert collect_tuples(monthly_df, *metric_columns) == [
        (copies**3, copies**3, copies**3, None)
    ]


def test_count_ids_excludes_null_ids_from_report_counts(spark):
    records = {
        schemas.FEEDERS: [make_feeder()],
        schemas.REPORTS: [report(), report(None), report("o3", minutes="0")],
    }
    mart_df = KpiTables(create_feeds(spark, records), count_ids=True).mart
    actual = collect_tuples(
        mart_df, "outage_events", "interrupted_customers", "oms_validity_pct"
    )
    assert actual == [(1, 200, 100.0)]
