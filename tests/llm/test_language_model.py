"""Check RNN gradients against finite differences and scores against reference token counts."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from gridtally.llm import queries
from gridtally.llm.language_model import (
    LanguageModelSettings,
    fit_language_model,
    score_likelihood,
)
from gridtally.llm.numerics import segment_bounds
from gridtally.llm.recurrent import END, GatedRecurrentNetwork
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    write_tables,
)


def tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def assert_counts_are_exact(row, text: str | None, counts: Counter) -> None:
    tokens = tokenize(text)
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    assert (row.n_tokens, row.train_tokens) == (len(tokens), counts.total())
    assert row.n_known == sum(token in counts for token in tokens)
    unigram_score = math.fsum(
        math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
    )
    assert row.base_score == pytest.approx(unigram_score, rel=1e-9, abs=1e-9)
    assert -math.inf < row.score < 0


@pytest.fixture
def network() -> GatedRecurrentNetwork:
    network = GatedRecurrentNetwork(np.ones((3, 4)), hidden=5)
    network.flat = np.random.default_rng(1).normal(0, 0.7, len(network.flat))
    return network


def test_gradient_matches_finite_differences(network):
    symbols = np.array([3, 7, 11, END, 5, END, END, 9, 9, 2, 6, END])
    bounds = np.append(0, np.flatnonzero(symbols == END) + 1)
    inputs, targets = (seq.reshape(2, 6).T for seq in (np.roll(symbols, 1), symbols))
    gradient, _ = network.gradient(inputs, targets, np.zeros((2, 5)))

    initial_params = network.flat
    losses = []
    for direction in (*np.eye(len(initial_params)), *-np.eye(len(initial_params))):
        network.flat = initial_params + 1e-6 * direction
        losses.append(-network.log_likelihoods(symbols, bounds).sum() / len(symbols))
    assert gradient == pytest.approx(
        np.subtract(*np.split(np.array(losses), 2)) / 2e-6, abs=1e-7
    )


def test_log_likelihood_is_independent_of_batching_and_window_size(network):
    rng = np.random.default_rng(2)
    sequences = [
        np.append(rng.integers(1, 12, size), END) for size in (40, 0, 7, 300, 7)
    ]
    unbatched = [
        network.log_likelihoods(seq, segment_bounds([len(seq)]))[0] for seq in sequences
    ]
    bounds = segment_bounds([len(seq) for seq in sequences])
    for window in (1, 3, 64, 10_000):
        batched = network.log_likelihoods(np.concatenate(sequences), bounds, window)
        assert batched == pytest.approx(unbatched)


def test_counts_are_exact_and_model_beats_unigram_on_held_out_text(spark, tmp_path):
    rng = random.Random(0)
    phrases = [generate_text(seed, 6).title() for seed in range(12)]
    texts = [
        " ".join(rng.choices(phrases, k=20)) + f" own{n % 300}" for n in range(400)
    ]
    texts += [*EDGE_CASE_TEXTS, " ".join(rng.choices(phrases, k=4000)), "y" * 100_000]
    rows = collect_by_doc_id(
        queries.likelihood_scores(
            spark, write_tables(tmp_path, make_document_rows(texts))
        )
    )

    held_out = {n for n in range(len(texts)) if zlib.crc32(str(n).encode()) % 5 == 1}
    counts = Counter(
        t for n, text in enumerate(texts) if n not in held_out for t in tokenize(text)
    )
    for doc_id, text in enumerate(texts):
        assert rows[doc_id].held_out == (doc_id in held_out)
        assert_counts_are_exact(rows[doc_id], text, counts)
    assert sum(rows[n].score for n in held_out) > 0.5 * sum(
        rows[n].base_score for n in held_out
    )


@pytest.mark.parametrize("cached_words", [0, 40])
def test_joins_uncached_word_counts_for_edge_case_rows(spark, cached_words):
    rows = make_document_rows(
        [*(generate_text(n) for n in range(20)), *EDGE_CASE_TEXTS]
    )
    rows += [
        rows[0],
        document(None, generate_text(30), None, None),
        document(None, generate_text(31)),
    ]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "score", "word", "count", "_row", "_rest"
    )
    model = fit_language_model(
        docs, LanguageModelSettings(cached_words=cached_words, slices=1)
    )
    assert model.counts.filter("is_cached").count() <= cached_words

    scored_rows = score_likelihood(
        docs.withColumn("original", docs["text"]), model
    ).collect()
    counts = Counter(token for row in rows for token in tokenize(row["text"]))
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert_counts_are_exact(row, row.original, counts)
    oov_mass = model.lexicon.masses.sum() - counts.total() - 0.5 * len(counts)
    assert oov_mass == 0.5 * 255


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    model = fit_language_model(
        create_documents_df(spark, []), LanguageModelSettings(slices=1)
    )
    assert score_likelihood(create_documents_df(spark, []), model).collect() == []
    scored_df = score_likelihood(
        create_documents_df(spark, make_document_rows(EDGE_CASE_TEXTS)), model
    )
    for doc_id, row in collect_by_doc_id(scored_df).items():
        assert_counts_are_exact(row, EDGE_CASE_TEXTS[doc_id], Counter())
