"""Model tests: holdout accuracy, data leakage and edge-case inputs."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, expr, lit, when

from gridtally import Feeds, KpiTables, Period, schemas
from gridtally.models import (
    energy_forecast,
    outage_cause,
    outage_duration,
    outage_risk,
    theft,
)
from gridtally.models.peer_groups import peer_groups
from gridtally.models.technical_loss import FEEDER_FEATURES, impute_loss_factors
from gridtally.operators.rollups import feeder_reliability
from gridtally.operators.versions import get_latest_submissions
from gridtally.plans import predictions
from gridtally.plans.statements import statement
from tests.comparison import assert_same_rows, open_database
from tests.hostile_feeds import generate_adversarial_feeds
from tests.records import (
    billing,
    make_customer,
    energy,
    make_event,
    make_feeder,
    create_feeds,
    create_table_df,
    meter,
    collect_tuples,
)


@pytest.fixture(scope="module")
def folder(data_root) -> str:
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def odd(spark) -> KpiTables:
    return KpiTables(create_feeds(spark, generate_adversarial_feeds(seed=4)))


def query_sql_model(folder: str, name: str, select: str, where: str) -> list[tuple]:
    query = f"SELECT {select} FROM ({statement(name)}) WHERE {where}"
    return open_database(folder).sql(query).fetchall()


def test_loss_factors_match_least_squares_fit(spark, folder, odd):
    for feeders in (Feeds.from_parquet(spark, folder).feeders, odd.feeds.feeders):
        pdf = feeders.join(impute_loss_factors(feeders), "feeder_id").toPandas()
        design = np.column_stack([np.ones(len(pdf)), pdf[list(FEEDER_FEATURES)]])
        is_valid = np.isfinite(design).all(axis=1) & (pdf.connected_customers > 0)
        is_measured = np.isfinite(pdf.technical_loss_factor)
        train_mask = is_valid & is_measured
        weights = np.linalg.lstsq(
            design[train_mask], pdf.technical_loss_factor[train_mask]
        )[0]
        fitted = np.where(is_valid.values[:, None], design, np.nan) @ weights

        np.testing.assert_allclose(pdf.predicted_factor, fitted, rtol=1e-9)
        imputed = pdf.technical_loss_factor.where(is_measured, fitted)
        np.testing.assert_allclose(pdf.filled_factor, imputed, rtol=1e-9)
        assert list(pdf.source) == list(
            np.select([is_measured, is_valid], ["survey", "model"], "none")
        )


def test_peer_groups_are_compact_and_independent_of_partitioning(spark, folder):
    feeders = Feeds.from_parquet(spark, folder).feeders
    groups = predictions.feeder_peer_groups(spark, folder)
    pdf = feeders.join(groups, "feeder_id").orderBy("feeder_id").toPandas()
    assert (
        len(pdf)
        == feeders.where(
            " AND ".join(f"{name} > 0" for name in FEEDER_FEATURES)
        ).count()
    )

    features = pdf[list(FEEDER_FEATURES)]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(pdf.peer_group).mean()
    distances = np.linalg.norm(scaled.values[:, None] - centroids.values, axis=2)
    assert list(pdf.peer_group.unique()) == [1, 2, 3, 4, 5, 6]
    np.testing.assert_allclose(pdf.distance, distances[pdf.index, pdf.peer_group - 1])
    assert (distances.argmin(axis=1) + 1 == pdf.peer_group).mean() >= 0.97
    assert (pdf.distance**2).mean() <= 0.9
    assert_same_rows(
        collect_tuples(peer_groups(feeders.repartition(7))), collect_tuples(groups)
    )


@pytest.mark.parametrize("collapsed", [False, True])
def test_few_distinct_feature_vectors_get_one_group_each(spark, monkeypatch, collapsed):
    if collapsed:
        monkeypatch.setattr(
            KMeansModel, "clusterCenters", lambda model: [np.zeros(3)] * 6
        )
    sizes = [30, 10, 10, 20, *[10] * 200, 0]
    records = [
        make_feeder(
            f"f{n:03d}", customers=size, line_length_km=0.1, transformer_count=3
        )
        for n, size in enumerate(sizes)
    ]
    groups = peer_groups(create_table_df(spark, schemas.FEEDERS, records))
    expected = [
        (f"f{n:03d}", {30: 1, 10: 2, 20: 3}[s], 0.0) for n, s in enumerate(sizes) if s
    ]
    assert_same_rows(collect_tuples(groups), expected)


def test_duration_model_beats_training_median_baseline(spark, folder):
    predicted_df = predictions.outage_duration_model(spark, folder)
    label_expr = "if(validation_flag = 'valid', duration_min, NULL)"
    is_holdout = "event_start >= '2025-07-01'"
    assert_same_rows(
        collect_tuples(predicted_df, "scada_event_id", "actual_min"),
        query_sql_model(
            folder, "scada_events_upsert", f"scada_event_id, {label_expr}", is_holdout
        ),
    )
    ((median,),) = query_sql_model(
        folder, "scada_events_upsert", f"median({label_expr})", f"NOT {is_holdout}"
    )
    pdf = predicted_df.toPandas()
    mae = (pdf.predicted_min - pdf.actual_min).abs().mean()
    assert mae <= 0.8 * (median - pdf.actual_min).abs().mean()


def test_cause_classifier_is_accurate_and_calibrated(spark, folder):
    pdf = predictions.outage_cause_classifier(spark, folder).toPandas()
    label_expr = "lower(trim(split_part(cause, ':', 1), ' '))"
    is_holdout = "event_start >= '2025-07-01'"
    holdout_rows = query_sql_model(
        folder, "scada_events_upsert", f"scada_event_id, {label_expr}", is_holdout
    )
    classes = set(pdf.predicted_cause)
    assert_same_rows(
        zip(pdf.scada_event_id, pdf.actual_cause),
        [
            (event_id, cause if cause in classes else None)
            for event_id, cause in holdout_rows
        ],
    )
    labelled = pdf.dropna()
    accuracy = (labelled.actual_cause == labelled.predicted_cause).mean()
    assert accuracy >= 0.7 and abs(labelled.confidence.mean() - accuracy) < 0.05
    assert set(pdf.predicted_cause) == set(labelled.actual_cause) - {"undetermined"}


def test_cause_classifier_is_robust_to_voltage_scaling(spark, folder):
    events = KpiTables(Feeds.from_parquet(spark, folder)).events
    scaled_cols = {
        name: col(name) * 3 for name in ("voltage_before_kv", "voltage_after_kv")
    }
    pdf = (
        outage_cause.classify_causes(events.withColumns(scaled_cols))
        .toPandas()
        .dropna()
    )
    assert (pdf.actual_cause == pdf.predicted_cause).mean() >= 0.78


def test_trip_models_avoid_label_leakage_and_handle_invalid_readings(odd):
    def mask_holdout_labels(label_col: str):
        is_training = expr("event_start < TIMESTAMP_NTZ '2025-07-01'")
        return odd.events.withColumn(label_col, when(is_training, col(label_col)))

    durations = [
        collect_tuples(
            outage_duration.predict_durations(events, odd.feeds.feeders).drop(
                "actual_min"
            )
        )
        for events in (odd.events, mask_holdout_labels("duration_min"))
    ]
    assert_same_rows(*durations)
    assert durations[0] and all(0 < minutes <= 1440 for _, minutes in durations[0])

    causes = [
        collect_tuples(outage_cause.classify_causes(events).drop("actual_cause"))
        for events in (odd.events, mask_holdout_labels("cause"))
    ]
    assert_same_rows(*causes)
    assert all(
        cause in ("storm", "planned maintenance") and 0 < p <= 1
        for _, cause, p in causes[0]
    )


def test_risk_model_meets_auc_threshold_and_matches_breach_rate(spark, folder):
    predicted_df = predictions.feeder_outage_risk(spark, folder)
    outcome_cols = "feeder_id, month, saidi_hours_per_customer > 1.2 AS breached"
    assert_same_rows(
        collect_tuples(predicted_df.drop("risk")),
        query_sql_model(
            folder,
            "feeder_monthly_kpis",
            outcome_cols,
            "month >= '2025-07' AND breached IS NOT NULL",
        ),
    )
    pdf = predicted_df.toPandas()
    pairwise_diffs = (
        pdf.risk[pdf.breached].values[:, None] - pdf.risk[~pdf.breached].values
    )
    assert (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2 >= 0.65
    assert abs(pdf.risk.mean() - pdf.breached.mean()) <= 0.06


def test_risk_model_ignores_current_and_future_month_reports(odd):
    def collect_risk_scores(reports):
        scored_df = outage_risk.predict_breach_risk(
            feeder_reliability(reports, odd.feeds.feeders)
        )
        return collect_tuples(
            scored_df.where("month <= '2025-09'"), "feeder_id", "month", "risk"
        )

    inflated = expr("customers_interrupted * if(month >= '2025-09', 1000, 1)")
    baseline = collect_risk_scores(odd.reports)
    assert_same_rows(
        collect_risk_scores(odd.reports.withColumn("customers_interrupted", inflated)),
        baseline,
    )
    assert baseline and all(0 < risk < 1 for *_, risk in baseline)


def test_forecasts_halve_naive_baseline_error(spark, folder):
    pdf = predictions.feeder_energy_forecast(spark, folder).toPandas()
    is_observed = "energy_injected_mwh > 0 AND month LIKE '____-__'"
    history = pd.DataFrame(
        query_sql_model(
            folder,
            "latest_energy",
            "feeder_id, month, energy_injected_mwh",
            is_observed,
        )
    ).pivot(index=0, columns=1, values=2)
    last_known = history.loc[:, :"2025-09"].ffill(axis=1)["2025-09"].dropna()
    assert len(pdf) == 3 * len(last_known)
    np.testing.assert_array_equal(pdf.last_known_mwh, last_known[pdf.feeder_id])
    actual = [history.at[key] for key in zip(pdf.feeder_id, pdf.month)]
    np.testing.assert_array_equal(pdf.actual_mwh, actual)

    errors = (
        pdf[["forecast_mwh", "last_known_mwh"]].sub(pdf.actual_mwh, axis=0).abs().sum()
    )
    assert errors.forecast_mwh <= errors.last_known_mwh / 2


def test_forecasts_ignore_data_in_forecast_horizon(odd):
    forecasts = [
        collect_tuples(
            energy_forecast.forecast_energy(get_latest_submissions(energy=df)).drop(
                "actual_mwh"
            )
        )
        for df in (odd.feeds.energy, odd.feeds.energy.where("month < '2025-10'"))
    ]
    assert_same_rows(*forecasts)
    assert forecasts[0] and all(0 < row[-1] < np.inf for row in forecasts[0])


def test_models_fall_back_without_training_data(spark):
    records = {
        schemas.FEEDERS: [make_feeder(line_length_km=1.0, transformer_count=1)],
        schemas.EVENTS: [make_event(start="2025-08-01", cause="Storm")],
        schemas.ENERGY: [energy("2025-01")],
    }
    tables = KpiTables(create_feeds(spark, records))
    feeders = tables.feeds.feeders
    assert collect_tuples(impute_loss_factors(feeders)) == [("f1", None, None, "none")]
    durations = outage_duration.predict_durations(tables.events, feeders)
    assert_same_rows(collect_tuples(durations), [("s1", 60.0, 60.0)])
    assert collect_tuples(outage_cause.classify_causes(tables.events)) == [
        ("s1", None, None, None)
    ]
    risks = outage_risk.predict_breach_risk(feeder_reliability(tables.reports, feeders))
    assert collect_tuples(risks, "risk") == [(0.05,)] * 6
    forecasts = energy_forecast.forecast_energy(tables.submissions)
    assert_same_rows(collect_tuples(forecasts, "forecast_mwh"), [(100.0,)] * 3)


def test_simulated_theft_ranks_above_invalid_submission(spark):
    rng = np.random.default_rng(8)
    months = Period("2025-01", "2025-12").months
    names = [*(f"f{n}" for n in range(30)), "tapped", "tampered", "misreported"]

    def simulate_energy_sold(name: str, month: str) -> float:
        if name == "misreported" and month == "2025-12":
            return -5000.0
        stolen_mwh = 12 * (
            name == "tapped" or (name == "tampered" and month >= "2025-09")
        )
        return 90 - stolen_mwh + rng.normal()

    keys = [(month, name) for name in names for month in months]
    records = {
        schemas.FEEDERS: [make_feeder(name) for name in (*names, "silent")],
        schemas.CUSTOMERS: [
            make_customer(name, name, meter_type="Dial") for name in names
        ],
        schemas.ENERGY: [
            energy(month, name, (100.0, simulate_energy_sold(name, month), 5.0))
            for month, name in keys
        ],
        schemas.BILLING: [billing(*key) for key in keys],
        schemas.METER: [meter(*key) for key in keys],
    }
    feeds = create_feeds(spark, records)
    signals = theft.theft_signals(
        get_latest_submissions(**feeds.monthly), feeds.customers, feeds.feeders
    )
    pdf = theft.suspicion_scores(signals).orderBy("inspection_order").toPandas()

    assert list(pdf.inspection_order) == list(range(1, len(names) + 2))
    assert dict(zip(pdf.feeder_id[:2], pdf.main_signal)) == {
        "tapped": "unexplained_loss_pct",
        "tampered": "loss_trend_pct_per_year",
    }
    assert pdf.suspicion_score[2:].max() < 0.3
    assert pdf.set_index("feeder_id").suspicion_score["silent"] == 0


def test_larger_outlier_ranks_first_for_inspection(spark):
    signals = {name: lit(0.0) for name in theft.SIGNAL_WEIGHTS}
    signals["unexplained_loss_pct"] = expr("double(if(id < 998, 0, id - 950))")
    feeders = spark.range(1000).selectExpr(
        "id", "string(id) AS feeder_id", "'A' AS company_name"
    )
    ranked_df = theft.suspicion_scores(feeders.withColumns(signals)).orderBy(
        "inspection_order"
    )
    assert collect_tuples(ranked_df.limit(2), "feeder_id") == [("999",), ("998",)]


def test_inspection_order_includes_every_registered_feeder(spark, folder):
    pdf = (
        predictions.theft_suspicion_scores(spark, folder)
        .orderBy("inspection_order")
        .toPandas()
    )
    registered_ids = collect_tuples(
        Feeds.from_parquet(spark, folder).feeders, "feeder_id"
    )
    assert_same_rows(zip(pdf.feeder_id), registered_ids)
    assert pdf.suspicion_score.is_monotonic_decreasing
    assert np.isfinite(pdf.suspicion_score).all()
