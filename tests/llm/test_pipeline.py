"""End-to-end pipeline tests on a synthetic corpus with a test case injected for each stage."""

from __future__ import annotations

import pyarrow as pa
import pytest

import corpus_pipeline
from gridtally.llm import language_id, tasks
from gridtally.llm.text import shards
from gridtally.sources.workspace import materialize
from tests.llm.corpus import (
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    write_tables,
)

BENCHMARK = pa.table({"item_id": [1], "text": [generate_text(500, 30)]})


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    clean_rows = [
        document(n, generate_text(n, 200), source=f"source {n % 3}") for n in range(20)
    ]
    clean_rows += [document(20, generate_text(20, 50_000), None, None)]
    dirty_rows = [
        document(30, None),
        document(31, "0 1 0 0 1"),
        document(32, generate_text(0, 200) + " again"),
        document(33, f"{generate_text(33)} {generate_text(500, 30)}"),
        document(34, f"{generate_text(34)} password=made-up"),
        clean_rows[1],
    ]
    expected_ids_by_stage = {
        "language_id": [*range(21), 1, 32, 33, 34],
        "near_dedup": [*range(21), 33, 34],
        "decontamination": [*range(21), 34],
        "secret_scan": [*range(21), 34],
    }
    data_dir = write_tables(tmp_path, benchmark=BENCHMARK)
    docs = with_extra_columns(
        create_documents_df(spark, clean_rows + dirty_rows),
        "language",
        "kept",
        "n_hit",
        "secrets",
    )
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
        assert docs.columns == columns
        assert sorted(row.doc_id for row in docs.collect()) == sorted(
            expected_ids_by_stage[name]
        )

    expected = [*clean_rows, document(34, f"{generate_text(34)} password=[SECRET]")]
    assert sorted(row[:5] for row in docs.collect()) == [
        tuple(row.values()) for row in expected
    ]
    mixed_df = corpus_pipeline.source_mixing(spark, docs, data_dir).filter("epoch = 0")
    char_counts = dict(mixed_df.groupBy("doc_id").sum("n_chars").collect())
    assert char_counts == {row["doc_id"]: row["n_chars"] for row in expected}


@pytest.mark.parametrize(
    ("name", "kept"), [("language_id", 24), ("near_dedup", 12), ("decontamination", 24)]
)
def test_arrow_batches_are_limited_to_about_one_megabyte(
    spark, tmp_path, configure, monkeypatch, name, kept
):
    log_path = tmp_path / "batch-sizes"

    def iter_shards_spy(batch, *args):
        with log_path.open("a") as log_file:
            print(batch.nbytes, file=log_file)
        return shards(batch, *args)

    for module in (tasks, language_id):
        monkeypatch.setattr(module, "shards", iter_shards_spy)
    configure({"spark.sql.shuffle.partitions": "1"})
    texts = [f"{generate_text(n // 2, 20_000)} {n}" for n in range(24)]
    data_dir = write_tables(tmp_path, make_document_rows(texts), benchmark=BENCHMARK)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    result_df = dict(corpus_pipeline.STAGES)[name](spark, docs, data_dir)

    assert len({row.text for row in result_df.collect()} & set(texts)) == kept
    batch_sizes = list(map(int, log_path.read_text().split()))
    assert sum(batch_sizes) >= sum(map(len, texts)) > 3e6
    assert max(batch_sizes) < 1.25e6
    assert spark.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_empty_corpus_returns_empty_mixture(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(tmp_path, benchmark=BENCHMARK)
        ).collect()
        == []
    )
