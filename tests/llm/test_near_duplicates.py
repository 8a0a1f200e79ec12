"""Check MinHash against exact Jaccard similarity and duplicate groups against brute force."""

from __future__ import annotations

import random
from itertools import combinations, pairwise

import numpy as np
import pytest

from gridtally.llm import components, minhash, near_duplicates, queries
from gridtally.llm.near_duplicates import (
    SimilarityRule,
    drop_near_duplicates,
    near_duplicate_groups,
)
from gridtally.llm.tasks import lists, records
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    generate_words,
    write_tables,
)


def counting(first: int, last: int) -> str:
    return " ".join(f"w{n}" for n in range(first, last))


def make_near_duplicate(template_seed: int, n_edits: int, rng: random.Random) -> str:
    words = generate_words(template_seed, 120)
    for position in rng.sample(range(120), n_edits):
        words[position] = f"edit{rng.randrange(5)}"
    return " ".join(words)


def brute_force_duplicate_groups(texts: list[str | None]) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))}
        for w in tokenized
    ]
    roots = list(range(len(texts)))
    for (a, set_a), (b, set_b) in combinations(enumerate(shingle_sets), 2):
        if set_a and 100 * len(set_a & set_b) >= 75 * len(set_a | set_b):
            low, high = sorted((roots[a], roots[b]))
            roots = [low if root == high else root for root in roots]
    return [(n, len(shingle_sets[n]), root, n == root) for n, root in enumerate(roots)]


@pytest.mark.parametrize("size", [3, 30, 3000])
def test_signature_match_rate_estimates_jaccard_similarity(size):
    sizes = (size, size * 4 // 3)
    texts = [
        counting(n * 10**4, n * 10**4 + 4 + n_shingles)
        for n in range(60)
        for n_shingles in sizes
    ]
    signatures = minhash.compute_signatures(
        *minhash.shingle_sets(to_binary_array(texts), 5), n_bins=128, seed=0
    )
    assert signatures.all() and (
        signatures[::2] == signatures[1::2]
    ).mean() == pytest.approx(0.75, abs=0.03)


def test_connected_components_merge_across_edge_blocks(spark, monkeypatch):
    monkeypatch.setattr(components, "_BLOCK_LINKS", 20)
    rng = random.Random(0)
    paths = [rng.sample(range(first, 60, 3), 20) for first in range(3)]
    edges = rng.sample([edge for path in paths for edge in pairwise(path)], 57)
    components_df = components.find_connected_components(
        spark.createDataFrame(edges, "a long, b long")
    )
    assert sorted(components_df.collect()) == [
        (node, node % 3) for node in range(3, 60)
    ]


def test_duplicate_groups_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    texts = [
        make_near_duplicate(n, n_edits, rng)
        for n in range(12)
        for n_edits in (0, 0, 1, 2, 3, 3, 4, 6)
    ]
    texts += [counting(start, start + 100) for start in range(0, 200, 10)]
    # One pair is exactly at the 0.75 Jaccard threshold; the other is one shingle below it.
    texts += map(counting, (1000, 1000, 2000, 2000), (1034, 1044, 2033, 2044))
    texts += [
        generate_text(50, 100_000),
        generate_text(50, 90_000),
        generate_text(50, 20_000) + generate_text(51, 80_000),
    ]
    texts += [
        "A  B\tc",
        "a b c",
        "a b c d",
        "É",
        "é",
        "x x x x x",
        "x x x x x x x",
        *EDGE_CASE_TEXTS,
    ]
    rng.shuffle(texts)
    groups_df = queries.duplicate_groups(
        spark, write_tables(tmp_path, make_document_rows(texts))
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts)


def test_finds_duplicate_pairs_that_do_not_match_bucket_hub(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_HUBS_PER_PASS", 8)

    class SingleBucketRule(SimilarityRule):
        def sketches(self, texts):
            n_shingles, fingerprint, _ = SimilarityRule.sketches(self, texts).flatten()
            buckets = lists(np.zeros(len(texts), np.int64), np.arange(len(texts) + 1))
            return records(
                n_shingles=n_shingles, fingerprint=fingerprint, buckets=buckets
            )

    # Adjacent texts overlap too little to be duplicates but too much to be pruned as candidates.
    texts = [counting(start, start + 100) for start in range(0, 1500, 25)]
    texts += [counting(start + 2, start + 102) for start in range(100, 1400, 100)]
    texts += [make_near_duplicate(1, 3, random.Random(seed)) for seed in range(80)]
    groups_df = near_duplicate_groups(
        create_documents_df(spark, make_document_rows(texts)), SingleBucketRule()
    )
    assert sorted(groups_df.collect()) == brute_force_duplicate_groups(texts)


def test_comparison_count_is_bounded_for_duplicates_and_shared_passages(
    spark, monkeypatch
):
    pair_counts = []
    original_confirm = near_duplicates._confirmed

    def confirm_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_confirm(pairs_df, *args)

    monkeypatch.setattr(near_duplicates, "_confirmed", confirm_spy)
    shared_prefix_texts = [
        f"{counting(0, 60)} {counting(n * 100, n * 100 + 30)}" for n in range(1, 1001)
    ]
    texts = (
        [generate_text(1)] * 1000
        + [f"{generate_text(2, 200)} own{n}" for n in range(1000)]
        + shared_prefix_texts
    )
    groups_df = near_duplicate_groups(
        create_documents_df(spark, make_document_rows(texts))
    )
    retained_ids = sorted(row.doc_id for row in groups_df.filter("kept").collect())
    assert retained_ids == [0, 1000, *range(2000, 3000)] and sum(pair_counts) < 5 * len(
        texts
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = make_document_rows(
        [generate_text(1), generate_text(1), generate_text(2), None, None]
    )
    rows += [
        rows[0],
        rows[1],
        rows[2],
        *[document(None, generate_text(1), None, None)] * 2,
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "kept", "component", "copies", "_key_hash"
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert sorted(str(row.doc_id) for row in deduped_df.collect()) == [
        "0",
        "2",
        "3",
        "4",
        "None",
        "None",
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(create_documents_df(spark, [])).collect() == []
