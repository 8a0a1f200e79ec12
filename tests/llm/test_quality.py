"""Tests for the quality classifier's word vectors, calibration and held-out accuracy."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from gridtally.llm import quality, queries
from gridtally.llm.numerics import sigmoid
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    to_binary_array,
    collect_by_doc_id,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    generate_words,
    write_tables,
)

SMALL_SETTINGS = quality.QualitySettings(buckets=1024, steps=300)


def generate_corrupted_text(seed: int) -> str:
    """Generate low-quality text using one of three corruption patterns."""
    words = generate_words(seed, 60)
    return ("!! ".join(words).upper(), " | ".join(words), " ".join(words[:3] * 20))[
        seed // 3 % 3
    ]


TEXTS = [
    generate_text(n, 30 + n % 90) if n % 3 else generate_corrupted_text(n)
    for n in range(600)
]
LABELS = [int(n % 3 > 0) for n in range(600)]


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def test_classifies_held_out_documents_without_label_leakage(spark, tmp_path):
    corrupted_labels = [
        1 - label if is_held_out(n) else label for n, label in enumerate(LABELS)
    ]
    labels = pa.table({"doc_id": range(600), "quality": corrupted_labels})
    corrupted_tail_text = generate_text(1, 2000) + " | ".join(
        generate_words(2, 400_000)
    )
    docs = make_document_rows([*TEXTS, corrupted_tail_text, *EDGE_CASE_TEXTS])
    rows = collect_by_doc_id(
        queries.quality_scores(spark, write_tables(tmp_path, docs, labels=labels))
    )

    assert len(rows) == len(docs)
    for doc_id, row in rows.items():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
        assert row.held_out == is_held_out(doc_id)
    assert (
        np.mean([rows[n].predicted == LABELS[n] for n in range(600) if is_held_out(n)])
        > 0.97
    )
    assert rows[600].predicted == 0 and rows[601].score == rows[602].score


def test_words_with_same_context_have_similar_vectors():
    vectors = quality.WordVectors(quality.QualitySettings(dimensions=512, buckets=4096))
    texts = ["the cat sleeps", "the dog sleeps", "buy cheap pills", "alone"]
    vectors.set_contexts(
        vectors.contexts([pa.record_batch({"text": to_binary_array(texts)})])
    )
    cat, dog, cheap, alone = vectors.pooled(
        to_binary_array(["cat", "dog", "cheap", "alone"])
    )[:, :512]
    assert cat @ dog > 0.9 > 0.3 > abs(cat @ cheap)
    assert np.count_nonzero(alone) == 4, "no context reaches across documents"


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < sigmoid(logits)).astype(float)
    assert quality.fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.08)


def test_edge_case_rows_and_labels_do_not_affect_other_scores(spark):
    rows = make_document_rows(TEXTS[:90]) + [document(None, TEXTS[1], None, None)] * 2
    clean_labels = [(n, LABELS[n]) for n in range(90)]
    dirty_labels = [
        *clean_labels,
        (0, LABELS[0]),
        (1, None),
        (None, 1),
        (999, 0),
        (2, 7),
    ]
    scores = []
    for labels, n_partitions in ((clean_labels, 1), (dirty_labels, 3)):
        docs = with_extra_columns(
            create_documents_df(spark, rows), "SCORE", "quality"
        ).repartition(n_partitions)
        labels_df = spark.createDataFrame(labels, "doc_id long, quality int")
        scored_df = quality.score_quality(
            docs, quality.fit_quality_model(docs, labels_df, SMALL_SETTINGS)
        )
        assert scored_df.columns[-3:] == ["odd.name", "quality", "score"]
        scores.append(sorted(row.score for row in scored_df.collect()))
    assert len(scores[0]) == 92 and scores[0] == pytest.approx(scores[1], abs=1e-9)


def test_scores_default_to_one_half_without_training_data(spark):
    empty_df = create_documents_df(spark, [])
    model = quality.fit_quality_model(
        empty_df, empty_df.selectExpr("doc_id", "1 AS quality"), SMALL_SETTINGS
    )
    assert quality.score_quality(empty_df, model).collect() == []
    scored_df = quality.score_quality(
        create_documents_df(spark, make_document_rows(EDGE_CASE_TEXTS)), model
    )
    assert {row.score for row in scored_df.collect()} == {0.5}
