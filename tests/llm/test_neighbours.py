"""Check nearest-neighbour recall, scores and ranking against brute-force search."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import neighbours, queries
from gridtally.llm.centroids import CentroidGraph, fit_balanced_centroids
from gridtally.llm.neighbours import IndexSettings, build_index, nearest_neighbours
from tests.llm.corpus import with_extra_columns, write_tables

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def make_embeddings_table(vectors: np.ndarray) -> pa.Table:
    embeddings = pa.array(list(vectors), pa.list_(pa.float32()))
    return pa.table({"vec_id": range(len(vectors)), "embedding": embeddings})


def compute_recall(rows: list, vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k, also asserting each query's row count, scores and ranking."""
    results_by_query = defaultdict(list)
    for row in sorted(rows):
        results_by_query[row.query_id].append(row)
    assert list(results_by_query) == list(range(0, len(vectors), 20))
    vectors, recalls = vectors.astype(np.float64), []
    for query_id, results in results_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert [row.rank for row in results] == list(range(1, k + 1))
        assert results == sorted(results, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in results] == pytest.approx(
            scores[[r.vec_id for r in results]], 1e-12
        )
        exact_top_k = np.argsort(-scores, kind="stable")[:k]
        recalls.append(len({row.vec_id for row in results} & set(exact_top_k)) / k)
    return np.mean(recalls)


def generate_clustered_vectors(count: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(40, 16))[rng.zipf(1.4, count) % 40]
    return np.float32(centres + rng.normal(0, 0.25, centres.shape))


def test_inverted_lists_are_balanced_and_graph_finds_nearest_centroid():
    points = generate_clustered_vectors(20_000)
    centroids = fit_balanced_centroids(points, 500, np.random.default_rng(0))
    exact_ids = (np.square(centroids).sum(axis=1) - 2 * points @ centroids.T).argmin(
        axis=1
    )
    assert np.bincount(exact_ids).max() < 4 * 40
    approx_ids, distances = CentroidGraph(centroids).nearest(points[:2000], 16)
    assert (approx_ids[:, 0] == exact_ids[:2000]).mean() > 0.97 and (
        np.diff(distances) >= 0
    ).all()


def test_recall_is_high_for_unclustered_vectors_with_varying_norms(spark, tmp_path):
    rng = np.random.default_rng(1)
    vectors = np.float32(
        rng.normal(size=(12_000, 32)) * rng.uniform(0.5, 1.5, (12_000, 1))
    )
    result_df = queries.embedding_neighbours(
        spark, write_tables(tmp_path, embeddings=make_embeddings_table(vectors))
    )
    assert compute_recall(result_df.collect(), vectors, 20) > 0.92


def test_sampled_recall_is_measured_on_held_out_queries(spark):
    vectors = np.random.default_rng(2).normal(size=(2000, 16))
    vectors = np.float32(vectors / np.linalg.norm(vectors, axis=1, keepdims=True))
    vectors_df = spark.createDataFrame(make_embeddings_table(vectors))
    queries_df = vectors_df.filter("vec_id < 16")
    index = build_index(vectors_df, IndexSettings(list_size=32))
    results = nearest_neighbours(
        index, queries_df, 10, recall=0.7, sample_size=8
    ).collect()

    sampled_queries = sorted(
        queries_df.selectExpr("xxhash64(vec_id)", "vec_id").collect()
    )
    ground_truth = {
        (q, n)
        for _, q in sampled_queries[8:]
        for n in np.argsort(-vectors @ vectors[q])[1:11]
    }
    expected_recall = len(
        ground_truth & {(row.query_id, row.vec_id) for row in results}
    ) / len(ground_truth)
    assert results[0].sampled_recall == pytest.approx(expected_recall)


def test_duplicate_vectors_share_one_posting_and_large_lists_are_split(
    spark, monkeypatch
):
    vectors = generate_clustered_vectors(6000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    vectors[::3] = vectors[0]
    vectors_df = spark.createDataFrame(make_embeddings_table(vectors))
    index = build_index(vectors_df, IndexSettings(list_size=32, sample_size=3000))
    assert (index.members.count(), index.own_sizes.sum()) == (6000, 4001)
    assert 4001 < index.sizes.sum() <= 4 * 4001

    original_scan = neighbours._scan_lists
    probe_counts = []

    def scan_spy(index, probes_df, k):
        probe_counts.append(probes_df.count())
        return original_scan(index, probes_df, k)

    monkeypatch.setattr(neighbours, "_scan_lists", scan_spy)
    monkeypatch.setattr(neighbours, "_BLOCK_ROWS", 50)
    results = nearest_neighbours(
        index, vectors_df.filter("vec_id % 20 = 0"), 10
    ).collect()
    assert compute_recall(results, vectors, 10) > 0.92
    assert probe_counts[0] < 0.2 * 300 * len(index.sizes)


def test_ignores_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = [
        (-20, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0, -5.0])] * 2,
        (1, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [1.0] * 3,
    ]
    rows = [
        *valid_rows,
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors)),
        (None, [9.0, 9.0]),
    ]
    vectors_df = with_extra_columns(
        spark.createDataFrame(rows, VECTORS_SCHEMA), "score", "point_id", "query_id"
    )
    result_df = nearest_neighbours(
        build_index(vectors_df), vectors_df.filter("vec_id % 20 = 0"), 20
    )
    assert sorted(row[:4] for row in result_df.collect()) == [
        (-20, 1, 2, 2.0),
        (-20, 2, 3, 2.0),
        (-20, 3, 1, -1.0),
    ]


def test_empty_index_or_queries_return_no_rows(spark):
    single_row_df = spark.createDataFrame([(0, [1.0])], VECTORS_SCHEMA)
    assert (
        nearest_neighbours(
            build_index(single_row_df.limit(0)), single_row_df, 5
        ).collect()
        == []
    )
    assert (
        nearest_neighbours(
            build_index(single_row_df), single_row_df.limit(0), 5
        ).collect()
        == []
    )
