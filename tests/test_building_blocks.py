"""Test the distributed operators against single-machine reference implementations."""

from __future__ import annotations

import itertools
import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gridtally.operators.benchmark import average_rank
from gridtally.operators.components import connected_components
from gridtally.operators.frontier import radial_efficiency
from gridtally.operators.intervals import merge_intervals
from gridtally.operators.ordering import with_average_rank, with_position
from gridtally.operators.outliers import sigma_clip
from tests.comparison import assert_same_rows
from tests.records import at, create_df, collect_tuples


@pytest.fixture
def many_partitions(configure):
    """Disable AQE partition coalescing, since a single shuffle partition would hide bugs."""
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


def test_positions_are_consecutive_in_code_point_order(spark, many_partitions):
    names = [f"{letter}{number}" for letter in "aZÉ～𝔸" for number in range(60)]
    random.Random(1).shuffle(names)
    numbered_df = with_position(create_df(spark, "name string", zip(names)), ["name"])
    assert_same_rows(
        collect_tuples(numbered_df), zip(sorted(names), itertools.count(1))
    )


def test_distributed_rank_averages_ties_across_partitions(spark, many_partitions):
    rng = random.Random(2)
    rows = [
        (n, rng.choice("ab"), rng.choice([0.0, -0.0, rng.random()])) for n in range(400)
    ]
    pandas_df = pd.DataFrame(rows, columns=["id", "team", "value"])
    ranked_df = with_average_rank(
        create_df(spark, "id bigint, team string, value double", rows),
        "value",
        "id",
        "rank",
        "team",
    )
    assert_same_rows(
        collect_tuples(ranked_df, "id", "rank"),
        enumerate(pandas_df.groupby("team").value.rank()),
    )


def test_average_rank_ignores_nulls(spark):
    df = create_df(spark, "value double", zip([1.0, 1.0, 3.0, 3.0, 3.0, 9.0, None]))
    ranked_df = df.select(average_rank(col("value")))
    assert collect_tuples(ranked_df) == list(zip([1.5, 1.5, 4, 4, 4, 6, None]))


@pytest.mark.parametrize(
    ("gap_hours", "longest", "lengths"),
    [
        (0, timedelta(hours=24), [1, 1, 1, 2, 2, 5, 24]),
        (1, None, [0] * 60 + [1, 3, 900]),
    ],
)
def test_intervals_merge_across_month_boundaries(
    spark, many_partitions, gap_hours, longest, lengths
):
    rng = random.Random(3)
    gap = timedelta(hours=gap_hours)
    month_starts = [at(f"2025-{month:02d}-01") for month in (1, 2, 3, 7)]
    intervals = []
    for _ in range(1500):
        start = rng.choice(month_starts) + timedelta(hours=rng.randrange(-30, 70))
        end = start + timedelta(hours=rng.choice(lengths))
        intervals.append((f"k{int(rng.expovariate(0.1))}", start, end, 1))

    expected = []
    for key, start, end, weight in sorted(intervals):
        previous = expected[-1] if expected and expected[-1][0] == key else None
        if previous and start <= previous[2] + gap:
            previous[2:4] = max(previous[2], end), previous[3] + weight
        else:
            expected.append([key, start, end, weight, previous and previous[2]])

    schema_ddl = "key string, start timestamp_ntz, end timestamp_ntz, weight bigint"
    merged_df = merge_intervals(
        create_df(spark, schema_ddl, intervals), "key", gap, longest
    )
    assert_same_rows(collect_tuples(merged_df), expected)


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    rng = random.Random(4)
    nodes = rng.sample(range(1000), 400)
    chain = nodes[:150]
    star = nodes[150:350]
    cycle = nodes[350:399]
    isolated_node = nodes[399]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *itertools.pairwise([*cycle, cycle[0], cycle[1]]),
        (isolated_node, isolated_node),
    ]
    components_df = connected_components(
        create_df(spark, "one bigint, other bigint", edges)
    )
    expected = [
        (n, min(component))
        for component in (chain, star, cycle)
        for n in component
        if n != min(component)
    ]
    assert_same_rows(collect_tuples(components_df), expected)


def test_sigma_clip_detects_masked_outliers_and_ignores_constant_groups(spark):
    inliers = np.random.default_rng(5).normal(size=200).tolist()
    groups = {
        "masked": [*inliers, 1e6, -1e4, 100.0, -8.0],
        "constant": [0.1] * 30,
        "single": [5.0],
    }
    expected = []
    for name, values in groups.items():
        remaining = np.array(values)
        for iteration in itertools.count(1):
            is_outlier = np.abs(remaining - remaining.mean()) > 3 * remaining.std()
            if not is_outlier.any():
                break
            for value in remaining[is_outlier].tolist():
                expected.append(
                    (
                        name,
                        value,
                        iteration,
                        "high" if value > remaining.mean() else "low",
                    )
                )
            remaining = remaining[~is_outlier]
    assert max(row[2] for row in expected) >= 4

    rows = [(name, value) for name, values in groups.items() for value in values]
    outliers_df = sigma_clip(
        create_df(spark, "name string, value double", rows), "name", "value"
    )
    assert_same_rows(collect_tuples(outliers_df), expected)


def test_radial_efficiency_matches_dual_solution_at_any_scale(spark):
    """By duality, efficiency is the maximum over prices of the lowest cost divided by a unit's cost."""
    rng = np.random.default_rng(6)
    frontier_points = np.array([(x, 1 / x) for x in np.linspace(0.8, 1.25, 12)])
    groups = {
        "curve": np.vstack(
            [frontier_points, frontier_points[:3], rng.uniform(0.8, 2, (25, 2)) + 0.2]
        ),
        "rescaled": rng.uniform(1, 5, (30, 2)) * (1e9, 1e-6),
        "ties": np.array([(1.0, 3.0), (1.0, 2.0), (2.0, 1.0), (4.0, 1.0), (2.0, 4.0)]),
        "single": np.array([(2.0, 3.0)]),
    }
    expected = []
    for name, points in groups.items():
        pairs = itertools.combinations(points, 2)
        prices = np.array(
            [(1, 0), (0, 1), *(abs(a - b)[::-1] for a, b in pairs if (a != b).any())]
        )
        costs = points @ prices.T
        scores = (costs.min(axis=0) / costs).max(axis=1)
        expected += [(name, n, score) for n, score in enumerate(scores.tolist())]

    rows = [
        (name, n, *p)
        for name, points in groups.items()
        for n, p in enumerate(points.tolist())
    ]
    units_df = create_df(spark, "name string, id bigint, x double, y double", rows)
    scored_df = radial_efficiency(units_df, "name", "x", "y")
    assert_same_rows(collect_tuples(scored_df, "name", "id", "efficiency"), expected)
