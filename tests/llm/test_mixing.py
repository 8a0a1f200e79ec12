"""Check that mixing keeps each source within one block of its target share and loses no text."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import mixing, queries
from gridtally.llm.mixing import (
    MixtureSettings,
    mix_sources,
    build_pfair_schedule,
    weights_to_quotas,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    document,
    create_documents_df,
    generate_text,
    with_extra_columns,
    write_tables,
)

SOURCES = ("web", "web", "web", "books", "code", None)
ROWS = [
    document(n, text, source=SOURCES[n % 6])
    for n, text in enumerate(
        [
            *(generate_text(n, n % 50) for n in range(200)),
            generate_text(0, 3000),
            *EDGE_CASE_TEXTS,
        ]
    )
]


def assert_proportional_order(order: list, weights: dict) -> None:
    block_counts = Counter()
    for n_slots, source in enumerate(order, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - n_slots * weight) < 1
            for name, weight in weights.items()
        )


def get_block_sources(chunks: list) -> list:
    blocks = sorted(
        {(chunk.slot, chunk.source) for chunk in chunks}, key=lambda block: block[0]
    )
    assert [slot for slot, _ in blocks] == list(range(len(blocks)))
    return [source for _, source in blocks]


@settings(deadline=None)
@given(st.dictionaries(st.text("abc", max_size=2), st.integers(1, 40), min_size=1))
def test_blocks_are_scheduled_between_release_and_deadline(quotas):
    schedule = build_pfair_schedule(quotas)
    entries = sorted((entry, name) for name in schedule for entry in schedule[name])
    assert all(entry.release <= entry.slot < entry.deadline for entry, _ in entries)
    weights = {name: quota / len(entries) for name, quota in quotas.items()}
    assert_proportional_order([name for _, name in entries] * 2, weights)


@given(st.dictionaries(st.text("abc", max_size=2), st.integers(1, 700), min_size=1))
def test_quotas_preserve_exactly_representable_proportions(weights):
    quotas = weights_to_quotas(
        {name: weight / 10 for name, weight in weights.items()}, 10_000
    )
    period = sum(quotas.values())
    total = sum(weights.values())
    assert all(
        quotas[name] * total == weight * period for name, weight in weights.items()
    )


@pytest.mark.parametrize(
    ("weights", "quotas"),
    [
        ({}, {}),
        ({"a": 1, "b": 2}, {"a": 1, "b": 2}),
        ({"a": 1, "b": 1, "tiny": 1e-9}, {"a": 50, "b": 50, "tiny": 1}),
        ({"a": 0.1234, "b": 0.3456, "c": 0.531}, {"a": 12, "b": 35, "c": 53}),
    ],
)
def test_rounds_only_proportions_finer_than_resolution(weights, quotas):
    assert weights_to_quotas(weights, 100) == quotas


def test_long_mixture_does_not_drift_with_repeating_decimal_weights(spark):
    weights = {"web": 1, "books": 2, "code": 4}
    recipe = MixtureSettings(weights, block_chars=1, n_blocks=70_000)
    chunks = (
        mix_sources(create_documents_df(spark, ROWS[:60]), recipe)
        .select("slot", "source")
        .collect()
    )
    assert_proportional_order(
        get_block_sources(chunks),
        {name: weight / 7 for name, weight in weights.items()},
    )


def test_blocks_are_full_and_chunks_reconstruct_every_document(spark):
    weights = {"web": 2, "books": 5, "code": 2, "": 1, "absent": 10}
    chunks = mix_sources(
        create_documents_df(spark, ROWS), MixtureSettings(weights, block_chars=500)
    ).collect()
    assert_proportional_order(
        get_block_sources(chunks), {"web": 0.2, "books": 0.5, "code": 0.2, None: 0.1}
    )

    block_sizes, texts = Counter(), defaultdict(str)
    for chunk in sorted(chunks, key=lambda chunk: (chunk.slot, chunk.offset)):
        assert (
            chunk.offset == block_sizes[chunk.slot]
            and chunk.release <= chunk.slot < chunk.deadline
        )
        block_sizes[chunk.slot] += chunk.end - chunk.start
        texts[chunk.doc_id, chunk.epoch] += chunk.text or ""
    assert set(block_sizes.values()) == {500}
    first_epoch_texts = {
        doc_id: text for (doc_id, epoch), text in texts.items() if epoch == 0
    }
    assert first_epoch_texts == {row["doc_id"]: row["text"] or "" for row in ROWS}


def test_order_is_independent_of_partitioning_and_bucket_size(spark, monkeypatch):
    recipe = MixtureSettings(
        {"web": 3, "code": 1, "books": 0}, block_chars=300, n_blocks=41
    )
    chunks = mix_sources(create_documents_df(spark, ROWS), recipe).collect()
    assert Counter(get_block_sources(chunks)) == {"web": 31, "code": 10}
    monkeypatch.setattr(mixing, "_BUCKET_CHARS", 1)
    repartitioned_df = create_documents_df(spark, ROWS[::-1]).repartition(5)
    assert set(mix_sources(repartitioned_df, recipe).collect()) == set(chunks)


def test_oversampled_document_is_distributed_across_partitions(spark, monkeypatch):
    docs = create_documents_df(
        spark, [*ROWS, document(1000, generate_text(1000, 20), source="motto")]
    )
    recipe = MixtureSettings({"web": 1, "motto": 9}, block_chars=200, n_blocks=2000)
    monkeypatch.setattr(mixing, "_BUCKET_CHARS", 30_000)
    monkeypatch.setattr(mixing, "_LAP_CHARS", 4000)
    chunks = (
        mix_sources(docs, recipe)
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    partition_counts = Counter(
        chunk.task for chunk in chunks if chunk.source == "motto"
    )
    assert max(partition_counts.values()) < partition_counts.total() / 5

    monkeypatch.setattr(mixing, "_EPOCHS_IN_PLACE", 10**6)
    baseline_chunks = mix_sources(docs, recipe).collect()
    assert Counter(chunk[:-1] for chunk in chunks) == Counter(
        map(tuple, baseline_chunks)
    )


def test_chunks_reconstruct_very_long_text(spark):
    text = "".join(f"\ufeff{n} é😀" for n in range(200_000))
    chunks = mix_sources(
        create_documents_df(spark, [document(1, text)]),
        MixtureSettings(block_chars=1001),
    )
    chunks = sorted(chunks.select("slot", "offset", "start", "end", "text").collect())
    assert [chunk.text for chunk in chunks] == [
        text[chunk.start : chunk.end] for chunk in chunks
    ]
    assert "".join(chunk.text for chunk in chunks).startswith(text)


def test_default_weight_is_proportional_to_sqrt_of_source_size(spark, tmp_path):
    rows = [
        document(n, "x" * 9999, source="large" if n % 10 else "small")
        for n in range(100)
    ]
    chunks = queries.source_mixture(spark, write_tables(tmp_path, rows)).collect()
    assert {(c.source, c.target_weight) for c in chunks} == {
        ("large", 0.75),
        ("small", 0.25),
    }
    assert_proportional_order(get_block_sources(chunks), {"large": 0.75, "small": 0.25})
    assert {chunk.doc_id for chunk in chunks} == set(range(100))


def test_source_mixture_query_includes_chunk_text(spark, tmp_path):
    rows = [
        document(n, generate_text(n, 10 + 2000 * n, "fr"), source=SOURCES[n])
        for n in range(5)
    ]
    chunks_df = queries.source_mixture(spark, write_tables(tmp_path, rows)).filter(
        "epoch = 0"
    )
    texts = defaultdict(str)
    for chunk in chunks_df.orderBy("start").collect():
        texts[chunk.doc_id] += chunk.text
    assert texts == {row["doc_id"]: row["text"] for row in rows}


def test_duplicate_rows_are_scheduled_separately(spark):
    duplicates_df = create_documents_df(spark, [document(None, "abc", None, None)] * 3)
    docs = with_extra_columns(duplicates_df, "SLOT", "_offset", "document")
    chunks = mix_sources(docs, MixtureSettings(block_chars=4)).collect()
    assert sorted((c.slot, c.text, c.document) for c in chunks) == [
        (slot, "abc", "extra") for slot in range(3)
    ]


@pytest.mark.parametrize(
    "recipe", [MixtureSettings(), MixtureSettings({"web": 1}, n_blocks=5)]
)
def test_empty_input_returns_empty_mixture(spark, recipe):
    assert mix_sources(create_documents_df(spark, []), recipe).collect() == []
