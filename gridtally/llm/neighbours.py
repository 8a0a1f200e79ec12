"""Approximate maximum inner product search over balanced posting lists.

The design follows Chen et al., "SPANN" (2021). Vectors are partitioned into posting lists of
roughly equal size, and vectors near a boundary are replicated to neighbouring lists. A query
traverses the centroid graph and probes only the lists within a distance ratio of the nearest one.
The ratio is tuned against brute-force results to reach the target recall.

Vectors are augmented with one extra dimension so that they all have the same norm. This reduces
maximum inner product search to nearest neighbour search (Bachrach et al., 2014).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    collect_list,
    desc,
    explode,
    expr,
    flatten,
    floor,
    get,
    inline,
    lit,
    pmod,
    posexplode,
    row_number,
    size,
    sort_array,
    spark_partition_id,
    struct,
    xxhash64,
)

from gridtally.llm.centroids import CentroidGraph, fit_balanced_centroids
from gridtally.llm.numerics import segment_bounds, normalize_rows
from gridtally.llm.tasks import Batches, lists, records, with_struct_fields
from gridtally.operators.joins import lookup_join
from gridtally.sources.workspace import materialize

# Approximate maximum number of queries, and of postings, that a task compares at a time.
_BLOCK_ROWS = 2048

# The cost is the negated score, so sorting the structs ascending puts the best hit first.
_HITS_SCHEMA = "query_id long, hits array<struct<cost: double, point_id: long>>"


@dataclass(frozen=True)
class IndexSettings:
    """Settings for building a vector index.

    The index has one posting list per ``list_size`` distinct vectors, up to ``max_lists``.
    Centroids are fitted on at most ``sample_size`` vectors, but all vectors are indexed. Each is
    stored in up to ``replicas`` lists within ``boundary_ratio`` times its minimum squared distance.
    """

    list_size: int = 256
    max_lists: int = 1 << 14
    sample_size: int = 1 << 17
    replicas: int = 4
    boundary_ratio: float = 1.15
    seed: int = 0


@dataclass(frozen=True)
class VectorIndex:
    """Materialized index tables, plus the small in-memory metadata sent to every task.

    ``points`` holds the deduplicated vectors, each keyed by its smallest id, and ``members`` maps
    every ``vec_id`` to its point. ``postings`` holds the points by ``list_id``. ``sizes`` is the
    posting count per list, and ``own_sizes`` is the same count excluding replicas.
    """

    points: DataFrame
    members: DataFrame
    postings: DataFrame
    dimensions: int
    graph: CentroidGraph
    sizes: np.ndarray
    own_sizes: np.ndarray


@dataclass(frozen=True)
class ListSelector:
    """Selects the posting lists to probe for each query.

    Of the ``width`` nearest lists, those beyond ``ratio`` times the minimum distance are pruned,
    unless they are needed to reach ``wanted`` points. ``recall`` is the selector's measured recall.
    """

    graph: CentroidGraph
    own_sizes: np.ndarray
    wanted: int
    width: int
    ratio: float = np.inf
    recall: float = 1.0

    def ratios(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's nearest lists and the minimum ratio needed to select each one."""
        unit_queries = np.pad(normalize_rows(queries), ((0, 0), (0, 1))).astype(
            np.float32
        )
        list_ids, distances = self.graph.nearest(unit_queries, self.width)
        sizes = self.own_sizes[list_ids]
        is_required = sizes.cumsum(axis=1) - sizes < self.wanted
        return list_ids, np.where(is_required, 1, distances / distances[:, :1])

    def select(self, vectors: pa.Array) -> pa.Array:
        list_ids, ratios = self.ratios(_to_matrix(vectors))
        is_selected = ratios <= self.ratio
        return lists(list_ids[is_selected], segment_bounds(is_selected.sum(axis=1)))


def _to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('infinity'), false))"
    )
    return vectors.selectExpr("bigint(vec_id) AS vec_id", "embedding").filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x <> 0)"
    )


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> VectorIndex:
    """Build an index from ``vec_id`` and ``embedding`` rows, ignoring duplicate rows.

    Rows are dropped if the id or vector is null, the vector is zero or has null or non-finite
    components, or its dimension is not the most common one. Other columns are ignored, and an
    empty table produces an index that returns no results.
    """
    valid_df = _filter_valid_vectors(vectors)
    length_counts = valid_df.groupBy(size("embedding").alias("length")).count()
    most_common = length_counts.orderBy(desc("count"), "length").first()
    dimensions = most_common["length"] if most_common else 1
    valid_df = valid_df.filter(size("embedding") == dimensions)
    deduplicated_df = valid_df.groupBy("embedding").agg(
        F.min("vec_id").alias("point_id")
    )
    points = materialize(deduplicated_df, "points")
    members = (
        lookup_join(valid_df, points, "embedding", "inner")
        .select("point_id", "vec_id")
        .distinct()
    )

    squared_norm = (
        "aggregate(embedding, 0D, (total, x) -> total + double(x) * double(x))"
    )
    n_points, max_norm = points.selectExpr(
        "count(*)", f"sqrt(max({squared_norm}))"
    ).first()

    def augment_to_unit_norm(embeddings: pa.Array) -> np.ndarray:
        scaled = _to_matrix(embeddings) / max_norm
        extra_dim = np.sqrt(
            np.maximum(1 - np.square(scaled).sum(axis=1, keepdims=True), 0)
        )
        return np.hstack((scaled, extra_dim)).astype(np.float32)

    sample_key = pmod(xxhash64("point_id", lit(settings.seed)), max(n_points, 1))
    sampled_df = points.filter(sample_key < settings.sample_size).orderBy(
        sample_key, "point_id"
    )
    sample = sampled_df.limit(settings.sample_size).toArrow()["embedding"]
    sample = (
        augment_to_unit_norm(sample)
        if len(sample)
        else np.zeros((1, dimensions + 1), np.float32)
    )
    n_lists = min(1 + n_points // settings.list_size, settings.max_lists, len(sample))
    graph = CentroidGraph(
        fit_balanced_centroids(sample, n_lists, np.random.default_rng(settings.seed))
    )

    @arrow_udf("array<int>")
    def assign_lists(embeddings: pa.Array) -> pa.Array:
        list_ids, distances = graph.nearest(
            augment_to_unit_norm(embeddings), 4 * settings.replicas
        )
        is_assigned = distances <= settings.boundary_ratio * distances[:, :1]
        is_assigned[:, settings.replicas :] = False
        return lists(list_ids[is_assigned], segment_bounds(is_assigned.sum(axis=1)))

    assigned_df = points.select(
        "*", posexplode(assign_lists("embedding")).alias("replica", "list_id")
    )
    postings = materialize(assigned_df, "postings")
    sizes = np.zeros((2, n_lists), np.int64)
    posting_counts = postings.groupBy("list_id").agg(
        F.count("*"), expr("count_if(replica = 0)")
    )
    for list_id, *counts in posting_counts.collect():
        sizes[:, list_id] = counts
    return VectorIndex(
        points, materialize(members, "members"), postings, dimensions, graph, *sizes
    )


def _top_k_hits(queries: pa.Table, points: pa.Table, count: int) -> pa.Table:
    """Return the top ``count`` points for each query, breaking ties by smallest id.

    Rounding in a matrix product varies by position, so the product is only used to select
    candidates. These are rescored pairwise, so a pair gets the same score in every block.
    """
    query_matrix = _to_matrix(queries["embedding"])
    point_matrix = _to_matrix(points["embedding"])
    count = min(count, len(point_matrix))
    approx_scores = query_matrix @ point_matrix.T
    tol = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(point_matrix, axis=1).max()
    )
    thresholds = np.partition(approx_scores, -count, axis=1)[:, -count] - tol
    rows, columns = np.nonzero(approx_scores >= thresholds[:, None])
    costs = np.zeros(len(rows))
    for query_component, point_component in zip(query_matrix.T, point_matrix.T):
        costs -= query_component[rows] * point_component[columns]
    ids = points["point_id"].to_numpy()[columns]
    offsets = np.searchsorted(rows, np.arange(len(query_matrix)))
    top_k = np.lexsort((ids, costs, rows))[
        (offsets[:, None] + np.arange(count)).ravel()
    ]
    hits = lists(
        records(cost=costs[top_k], point_id=ids[top_k]),
        np.arange(len(query_matrix) + 1) * count,
    )
    return pa.table({"query_id": queries["query_id"], "hits": hits})


def _merge_top_k_hits(hits: DataFrame, count: int) -> DataFrame:
    """Merge partial hits into the top ``count`` distinct points for each query.

    Hits are pre-aggregated within groups of adjacent partitions to bound the number collected
    per query.
    """
    deduplicated = F.filter("hits", lambda hit, i: ~hit.eqNullSafe(get("hits", i - 1)))
    hits = hits.withColumn("branch", floor(spark_partition_id() / 64))
    for group_keys in (["query_id", "branch"], ["query_id"]):
        merged_df = hits.groupBy(group_keys).agg(
            flatten(collect_list("hits")).alias("hits")
        )
        sorted_df = with_struct_fields(
            merged_df, struct(sort_array("hits").alias("hits"))
        )
        hits = sorted_df.select(
            *group_keys, F.slice(deduplicated, 1, count).alias("hits")
        )
    return hits.select("query_id", inline("hits"))


def _tune_list_selector(
    index: VectorIndex, sample: pa.Table, n_tuning: int, wanted: int, recall: float
) -> ListSelector:
    """Find the narrowest selector that reaches ``recall`` on the first ``n_tuning`` queries.

    Its recall is evaluated on the remaining queries, or on the whole sample if none are held out.
    """
    selector = ListSelector(index.graph, index.own_sizes, wanted, width=wanted)
    if not len(sample) or not index.sizes.any():
        return selector
    indexed_sample = sample.set_column(0, "query_id", [np.arange(len(sample))])

    def brute_force_search(batches: Batches) -> Batches:
        for batch in batches:
            yield from _top_k_hits(indexed_sample, pa.table(batch), wanted).to_batches()

    ground_truth = _merge_top_k_hits(
        index.points.mapInArrow(brute_force_search, _HITS_SCHEMA), wanted
    )
    hit_lists = index.postings.select("point_id", "list_id").join(
        broadcast(ground_truth), "point_id"
    )
    hit_lists = (
        hit_lists.groupBy("query_id", "point_id").agg(collect_list("list_id")).collect()
    )
    query_indices, point_ids = np.array([row[:2] for row in hit_lists], np.int64).T
    is_tuning = query_indices < n_tuning
    is_eval = point_ids != sample["query_id"].to_numpy()[query_indices]
    if not is_tuning.all():
        is_eval &= ~is_tuning

    while True:
        list_ids, ratios = selector.ratios(_to_matrix(sample["embedding"]))
        list_ratios = [
            dict(zip(*row)) for row in zip(list_ids.tolist(), ratios.tolist())
        ]
        min_ratios = np.array(
            [min(list_ratios[q].get(i, np.inf) for i in ids) for q, _, ids in hit_lists]
        )
        # Allow half of the miss budget for hits outside the beam, leaving the rest for pruning.
        if np.isfinite(min_ratios[is_tuning]).mean() >= (1 + recall) / 2:
            ratio = np.quantile(min_ratios[is_tuning], recall, method="higher")
            found = (np.isfinite(min_ratios) & (min_ratios <= ratio))[is_eval]
            return replace(
                selector, ratio=ratio, recall=float(found.mean()) if len(found) else 1.0
            )
        selector = replace(selector, width=selector.width * 3 // 2 + 1)


def _scan_lists(index: VectorIndex, probes: DataFrame, wanted: int) -> DataFrame:
    """Score each list's postings against the queries that probe it.

    To handle skew, a list with many postings or many queries is salted into blocks on that side.
    Each pair of query block and posting block is then scored as a separate group.
    """
    probe_counts = dict(probes.groupBy("list_id").count().collect())
    list_ids = np.array(
        [list_id for list_id in probe_counts if index.sizes[list_id]], np.int32
    )
    block_counts = pa.table(
        {
            "list_id": list_ids,
            "query_blocks": 1
            + np.array([probe_counts[i] for i in list_ids], np.int64) // _BLOCK_ROWS,
            "point_blocks": 1 + index.sizes[list_ids] // _BLOCK_ROWS,
        }
    )
    block_counts = broadcast(probes.sparkSession.createDataFrame(block_counts))

    def group_by_block(df: DataFrame, side: str, other_side: str):
        return (
            df.join(block_counts, "list_id")
            .selectExpr(
                "list_id + 0 AS list_id",
                f"pmod(xxhash64({side}_id), {side}_blocks) AS {side}_block",
                f"explode(sequence(0L, {other_side}_blocks - 1)) AS {other_side}_block",
                f"{side}_id",
                "embedding",
            )
            .groupBy("list_id", "query_block", "point_block")
        )

    def score_block(queries: pa.Table, points: pa.Table) -> pa.Table:
        if len(queries) and len(points):
            return _top_k_hits(queries, points, wanted)
        empty_ids = np.zeros(0, np.int64)
        hits = lists(records(cost=np.zeros(0), point_id=empty_ids), [0])
        return pa.table({"query_id": empty_ids, "hits": hits})

    posting_blocks = group_by_block(index.postings, "point", "query")
    block_pairs = group_by_block(probes, "query", "point").cogroup(posting_blocks)
    return block_pairs.applyInArrow(score_block, _HITS_SCHEMA)


def nearest_neighbours(
    index: VectorIndex,
    queries: DataFrame,
    k: int,
    recall: float = 0.96,
    sample_size: int = 256,
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``queries`` has the same schema and validation rules as the indexed rows, and a query never
    matches its own id. The score is the double-precision inner product, with ties broken by
    smallest id. A query returns fewer than ``k`` rows only if there are no more candidates.

    The search is tuned to ``recall`` on up to ``sample_size`` queries. ``sampled_recall`` is
    measured on up to ``sample_size`` held-out queries, or on all queries if tuning used them all.
    """
    if not 0 < recall <= 1:
        raise ValueError("recall must be above 0 and at most 1")
    n_candidates = k + 1
    valid_df = _filter_valid_vectors(queries).filter(
        size("embedding") == index.dimensions
    )
    valid_df = materialize(
        valid_df.withColumnRenamed("vec_id", "query_id").distinct(), "queries"
    )
    sample = valid_df.orderBy(xxhash64("query_id")).limit(2 * sample_size).toArrow()
    selector = _tune_list_selector(index, sample, sample_size, n_candidates, recall)

    @arrow_udf("array<int>")
    def select_lists(embeddings: pa.Array) -> pa.Array:
        return selector.select(embeddings)

    routed_df = materialize(
        valid_df.withColumn("lists", select_lists("embedding")), "routes"
    )
    probes = routed_df.select(
        "query_id", "embedding", explode("lists").alias("list_id")
    )
    hits = _merge_top_k_hits(_scan_lists(index, probes, n_candidates), n_candidates)

    # Duplicate vectors tie on score, so only a point's smallest ids can reach any query's top k.
    member_rank = row_number().over(Window.partitionBy("point_id").orderBy("vec_id"))
    candidates = index.members.withColumn("place", member_rank).filter(
        col("place") <= n_candidates
    )
    rank = row_number().over(Window.partitionBy("query_id").orderBy("cost", "vec_id"))
    return (
        lookup_join(hits, candidates, "point_id", "inner")
        .filter("vec_id <> query_id")
        .select(
            "query_id", rank.alias("rank"), "vec_id", (0 - col("cost")).alias("score")
        )
        .filter(col("rank") <= k)
        .withColumn("sampled_recall", lit(selector.recall))
    )
