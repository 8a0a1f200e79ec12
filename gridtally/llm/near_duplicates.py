"""Near-duplicate document clustering using MinHash LSH and star-shaped candidate graphs.

1. Documents with identical shingle sets are deduplicated, keeping the smallest ID.
2. In each bucket, the most central member is the hub and is compared with the others on their full
   shingle sets, so n members need n - 1 comparisons. Verified edges form connected components.
3. A star misses edges between members that are not similar to its hub. If those members are still
   in different components, they are rebucketed by their rarest shared shingles. This prefix
   filtering is exact (Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008)
   and prunes large groups that only share a quoted passage or a template. The few remaining
   buckets are processed with additional hubs.

No match between two documents that share a bucket is lost, and no bucket is collected in one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bool_and,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    least,
    posexplode,
    row_number,
    sort_array,
    struct,
    when,
)

from gridtally.llm.components import find_connected_components
from gridtally.llm.minhash import band_buckets, shingle_sets, compute_signatures
from gridtally.llm.tasks import lists, map_text_shards, records, with_struct_fields
from gridtally.operators.joins import lookup_join, enable_exchange_reuse
from gridtally.sources.workspace import materialize
from gridtally.task_size import limit_arrow_batch_size

_SKETCH_SCHEMA = "n_shingles long, fingerprint binary, buckets array<long>"

# Maximum number of additional hubs per bucket in each pass.
_HUBS_PER_PASS = 256


@dataclass(frozen=True)
class SimilarityRule:
    """Documents match if the Jaccard similarity of their shingle sets is at least ``percent``%.

    With the default bands, the probability that a pair shares no bucket is about 5e-6 at 75%
    similarity and below 1e-7 at 80%. Shingles are 64-bit hashes.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    bins_per_band: int = 4
    seed: int = 0

    def sketches(self, texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(texts, self.shingle_words)
        signatures = compute_signatures(
            shingles, bounds, self.bands * self.bins_per_band, self.seed
        )
        buckets = band_buckets(signatures, self.bands).ravel().view(np.int64)
        digests = [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
        return records(
            n_shingles=np.diff(bounds),
            fingerprint=pa.array(digests, pa.binary()),
            buckets=lists(buckets, np.arange(len(texts) + 1) * self.bands),
        )

    def full_sets(self, texts: pa.Array) -> pa.Array:
        shingles, bounds = shingle_sets(texts, self.shingle_words)
        return lists(shingles.view(np.int64), bounds)


def near_duplicate_groups(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every input row. A
    component's ID is its smallest ``doc_id``, and that document is the one kept.

    Texts are split on whitespace, with A-Z lowercased, and are never truncated. Each ID must
    identify a single text; duplicate rows get the same result. Rows with no words or a null ID
    never match and are always kept. Other columns are ignored, and empty input gives empty output.
    """
    docs = docs.select("doc_id", "text")
    with limit_arrow_batch_size(docs.sparkSession):
        sketches = materialize(
            with_struct_fields(
                docs, map_text_shards(rule.sketches, _SKETCH_SCHEMA)
            ).drop("text"),
            "sketches",
        )
    is_linkable = expr("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sketches = materialize(
        sketches.filter(is_linkable)
        .groupBy("fingerprint", "n_shingles", "buckets")
        .agg(F.min("doc_id").alias("doc_id")),
        "originals",
    )
    components = _cluster_candidates(
        _find_candidates(docs, distinct_sketches, rule), rule
    )
    groups = _with_component(
        distinct_sketches.select("fingerprint", "doc_id"), components
    )
    keyed_sketches = sketches.withColumn(
        "fingerprint", when(is_linkable, col("fingerprint"))
    )
    return (
        lookup_join(
            keyed_sketches, groups.select("fingerprint", "component"), "fingerprint"
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_near_duplicates(
    docs: DataFrame, rule: SimilarityRule = SimilarityRule()
) -> DataFrame:
    """Keep one row per group of near-duplicates or duplicate rows, preserving the input columns."""
    duplicates = materialize(
        near_duplicate_groups(docs, rule)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(bool_and("kept").alias("kept"), F.count("*").alias("copies"))
        .filter("NOT kept OR copies > 1"),
        "surplus",
    )
    repeated_ids = materialize(duplicates.filter("kept").select("doc_id"), "repeated")
    unique_docs = lookup_join(docs, duplicates.select("doc_id"), "doc_id", "left_anti")
    deduplicated_docs = lookup_join(
        docs, repeated_ids, "doc_id", "left_semi"
    ).dropDuplicates(["doc_id"])
    return docs.limit(0).unionByName(unique_docs).unionByName(deduplicated_docs)


def _find_candidates(
    docs: DataFrame, distinct_sketches: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Return distinct documents that share ``buckets``, with ``shingles`` and ``centrality``."""
    memberships = distinct_sketches.select("doc_id", explode("buckets").alias("bucket"))
    shared_buckets = memberships.groupBy("bucket").count().filter("count > 1")
    doc_buckets = (
        lookup_join(memberships, shared_buckets, "bucket", "inner")
        .groupBy("doc_id")
        .agg(
            collect_list("bucket").alias("buckets"), F.sum("count").alias("centrality")
        )
    )
    texts = doc_buckets.join(docs, "doc_id").dropDuplicates(["doc_id"])
    sets = with_struct_fields(
        texts, struct(map_text_shards(rule.full_sets, "array<long>").alias("shingles"))
    )
    size = F.size("shingles").cast("bigint")
    with limit_arrow_batch_size(docs.sparkSession):
        return materialize(sets.withColumn("size", size).drop("text"), "candidates")


def _cluster_candidates(candidates: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return the connected components of the candidates as ``node`` and ``root`` columns.

    Each bucket member has a ``component``, a ``size``, and ``at_most``, an upper bound on its
    overlap with any match found through that bucket.
    """
    sets = candidates.select("doc_id", "shingles")
    members = candidates.selectExpr(
        "*", "explode(buckets) AS bucket", "doc_id AS component", "size AS at_most"
    )
    hubs = _first(members, 1, desc("centrality"))
    components = find_connected_components(
        _confirmed(_hub_candidate_pairs(members, hubs, rule), sets, rule)
    )

    members = _filter_linkable_members(
        _bucket_by_rarest_shingles(
            _find_unresolved_candidates(candidates, components), rule
        ),
        rule,
    )
    while True:
        hubs = _first(members.filter("is_stray"), _HUBS_PER_PASS)
        edges = _confirmed(_hub_candidate_pairs(members, hubs, rule), sets, rule)
        components = find_connected_components(edges.union(components))
        large_bucket_members = members.filter(col("strays") > _HUBS_PER_PASS)
        if large_bucket_members.isEmpty():
            return components
        remaining_members = lookup_join(
            large_bucket_members, hubs, ["bucket", "doc_id"], "left_anti"
        )
        members = _filter_linkable_members(
            _with_component(remaining_members, components), rule
        )


def _first(members: DataFrame, count: int, *order: Column) -> DataFrame:
    """Return the top ``count`` members per bucket. Each task shuffles only its local top rows."""
    rank = row_number().over(Window.partitionBy("bucket").orderBy(*order, "doc_id"))
    return members.withColumn("place", rank).filter(col("place") <= count)


def _with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    roots = components.withColumnRenamed("node", "doc_id")
    labelled = lookup_join(rows, roots, "doc_id").withColumn(
        "component", coalesce("root", "doc_id")
    )
    return labelled.drop("root")


def _meets_similarity_threshold(
    overlap: Column, size: Column, other_size: Column, rule: SimilarityRule
) -> Column:
    """Check whether sets of these sizes sharing ``overlap`` shingles meet the Jaccard threshold."""
    return 100 * overlap >= rule.percent * (size + other_size - overlap)


def _hub_candidate_pairs(
    members: DataFrame, hubs: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Pair each hub with bucket members from other components that could meet the threshold."""
    bucket_hubs = hubs.select(
        "bucket", struct("doc_id", "component", "size", "at_most").alias("hub")
    )
    max_overlap = least("at_most", "hub.at_most")
    return (
        lookup_join(members, bucket_hubs, "bucket", "inner")
        .filter("component <> hub.component")
        .filter(
            _meets_similarity_threshold(max_overlap, col("size"), col("hub.size"), rule)
        )
        .selectExpr(
            "doc_id", "hub.doc_id AS hub", "component AS node", "hub.component AS root"
        )
        .distinct()
    )


def _confirmed(pairs: DataFrame, sets: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Return edges between the components of pairs whose full shingle sets meet the threshold."""
    for join_key in ("doc_id", "hub"):
        pairs = lookup_join(
            pairs, sets.toDF(join_key, f"{join_key}_set"), join_key, "inner"
        )
    overlap = F.size(array_intersect("doc_id_set", "hub_set")).cast("bigint")
    return (
        with_struct_fields(pairs, struct(overlap.alias("overlap")))
        .filter(
            _meets_similarity_threshold(
                col("overlap"), F.size("doc_id_set"), F.size("hub_set"), rule
            )
        )
        .select("node", "root")
    )


def _has_multiple_components() -> Column:
    """Return an aggregate expression that is true if a group has more than one component."""
    return F.min("component") < F.max("component")


def _find_unresolved_candidates(
    candidates: DataFrame, components: DataFrame
) -> DataFrame:
    """Return candidates in buckets the first hub pass left unresolved, with their ``component``."""
    labelled = _with_component(candidates.select("doc_id", "buckets"), components)
    members = enable_exchange_reuse(labelled).select(
        "doc_id", "component", explode("buckets").alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        (_has_multiple_components() & (F.count("*") > 2)).alias("is_open")
    )
    return (
        lookup_join(members, buckets.filter("is_open"), "bucket", "left_semi")
        .groupBy("doc_id")
        .agg(F.min("component").alias("component"))
        .join(candidates, "doc_id")
    )


def _bucket_by_rarest_shingles(
    candidates: DataFrame, rule: SimilarityRule
) -> DataFrame:
    """Bucket candidates by each of the rarest shingles they share with other components.

    This is prefix filtering: with shingles sorted rarest first, the entire overlap of two matching
    sets lies at or after their first common shingle. A document therefore needs a bucket for a
    shingle only if enough shingles remain to meet the threshold.
    """
    doc_cols = ("doc_id", "component", "size")
    sets = enable_exchange_reuse(candidates.select(*doc_cols, "shingles"))
    doc_shingles = sets.select(*doc_cols, explode("shingles").alias("bucket"))
    shared_shingles = (
        doc_shingles.groupBy("bucket")
        .agg(when(_has_multiple_components(), F.count("*")).alias("uses"))
        .dropna()
    )
    return (
        lookup_join(doc_shingles, shared_shingles, "bucket", "inner")
        .groupBy(*doc_cols)
        .agg(
            sort_array(collect_list(struct("uses", "bucket")), asc=False).alias("order")
        )
        .select(*doc_cols, posexplode("order.bucket").alias("commoner", "bucket"))
        .withColumn("at_most", col("commoner").cast("bigint") + 1)
        .filter(100 * col("at_most") >= rule.percent * col("size"))
    )


def _filter_linkable_members(members: DataFrame, rule: SimilarityRule) -> DataFrame:
    """Keep the members that could still form a new edge within their bucket.

    In a matching pair, the smaller set can meet the threshold against a set of its own size, and
    the larger can meet it against the smallest such set. Every new edge involves a member outside
    the bucket's largest component (counted in ``strays``), so only those members need to be hubs.
    """
    members = enable_exchange_reuse(
        members.select("bucket", "doc_id", "component", "size", "at_most")
    )
    max_overlap = col("at_most")
    size = col("size")
    min_size = F.min(
        when(_meets_similarity_threshold(max_overlap, size, size, rule), size)
    )
    buckets = members.groupBy("bucket").agg(
        when(_has_multiple_components(), min_size).alias("smallest")
    )
    eligible_members = enable_exchange_reuse(
        lookup_join(members, buckets.dropna(), "bucket", "inner").filter(
            _meets_similarity_threshold(max_overlap, size, col("smallest"), rule)
        )
    )
    largest_components = (
        eligible_members.groupBy("bucket", "component")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(struct("count", "component")).alias("largest"),
            F.sum("count").alias("count"),
        )
        .selectExpr(
            "bucket", "largest.component AS largest", "count - largest.count AS strays"
        )
    )
    linkable_members = lookup_join(
        eligible_members, largest_components.filter("strays > 0"), "bucket", "inner"
    )
    return materialize(
        linkable_members.selectExpr("*", "component <> largest AS is_stray"), "members"
    )
