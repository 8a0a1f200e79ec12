"""Test the FM-index and contamination metrics against a brute-force search."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gridtally.llm import queries
from gridtally.llm.decontamination import (
    ContaminationRule,
    batch_bytes_for,
    decontaminate,
    find_contamination,
)
from gridtally.llm.fm_index import FmIndex, build_suffix_array
from gridtally.llm.text import SHARD_BYTES
from gridtally.task_size import BATCH_BYTES
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    document,
    create_documents_df,
    make_document_rows,
    generate_text,
    with_extra_columns,
    generate_words,
    write_tables,
)

SYMBOLS = st.integers(1, 5)

LONG_ITEM_WORDS = generate_words(100, 30, "fr")
BENCHMARK_ITEMS = [
    (2, " ".join(LONG_ITEM_WORDS)),
    (
        10,
        " ".join(LONG_ITEM_WORDS[5:20])
        .upper()
        .replace("É", "é")
        .replace("È", "è")
        .replace("Ç", "ç"),
    ),
    (3, "Short, item!"),
    (3, "Short, item!"),
    (4, "la la"),
    (5, None),
    (6, "..."),
    (None, "nameless"),
]
BENCHMARK = pa.table(dict(zip(("item_id", "text"), zip(*BENCHMARK_ITEMS))))
TEXTS = [
    " ".join(LONG_ITEM_WORDS[:12]),
    " ".join(LONG_ITEM_WORDS[12:25]),
    f"😀 {generate_text(1)}: "
    + " --\n".join(LONG_ITEM_WORDS)
    + f". {generate_text(2)}",
    "short ITEM " + generate_text(3, 38),
    "short ITEM " + generate_text(3, 39),
    "la la la, short",
    "item short item short item nameless",
    generate_text(4, 200_000) + " short_item",
    *EDGE_CASE_TEXTS,
]


def brute_force(text: str | None) -> tuple:
    def tokenize(text: str | None) -> list[bytes]:
        return re.findall(
            rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
        )

    doc_words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text))
        for item_id, item_text in BENCHMARK_ITEMS
        if tokenize(item_text)
    ):
        ngram_size = min(13, len(item_words))
        ngrams = {
            tuple(item_words[pos : pos + ngram_size])
            for pos in range(len(item_words) - ngram_size + 1)
        }
        for pos in range(len(doc_words)):
            if tuple(doc_words[pos : pos + ngram_size]) in ngrams:
                hit_positions.update(range(pos, pos + ngram_size))
                matched_ids.add(item_id)
    item_ids = sorted(map(str, matched_ids - {None}))
    return (
        len(doc_words),
        len(hit_positions),
        item_ids,
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(doc_words),
    )


@settings(deadline=None)
@given(st.lists(SYMBOLS, max_size=200), st.lists(SYMBOLS, min_size=1, max_size=4))
def test_fm_index_finds_all_occurrences(text, pattern):
    terminated_text = [*text, 0]
    expected_suffix_array = sorted(
        range(len(terminated_text)), key=lambda pos: terminated_text[pos:]
    )
    assert (
        build_suffix_array(np.array(terminated_text)).tolist() == expected_suffix_array
    )

    index = FmIndex(np.array(text, int))
    encoded_pattern = np.array([symbol if symbol in text else 0 for symbol in pattern])
    (first,), (count,) = index.search(
        encoded_pattern, np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        pos for pos in range(len(text)) if text[pos : pos + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first, first + count))) == expected


def test_contamination_metrics_match_brute_force(spark, tmp_path):
    data_dir = write_tables(tmp_path, make_document_rows(TEXTS), benchmark=BENCHMARK)
    rows = collect_by_doc_id(queries.benchmark_contamination(spark, data_dir))
    for doc_id, (n_words, n_hit, item_ids, contaminated) in enumerate(
        map(brute_force, TEXTS)
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert rows[doc_id] == (
            doc_id,
            n_words,
            n_hit,
            len(item_ids),
            digest,
            contaminated,
        )
    assert [rows[n].contaminated for n in range(5)] == [False, True, True, True, False]
    assert brute_force(TEXTS[2])[2] == ["10", "2"]


def test_blockwise_search_matches_brute_force_on_edge_case_rows(spark):
    rows = [*make_document_rows(TEXTS[:7]), *[document(None, TEXTS[2], None, None)] * 2]
    docs = with_extra_columns(
        create_documents_df(spark, rows), "n_hit", "item_id", "_found", "_record"
    )
    results = find_contamination(
        docs, spark.createDataFrame(BENCHMARK), ContaminationRule(block_bytes=150)
    ).collect()
    assert len(results) == len(rows)
    for row in results:
        assert (row.n_words, row.n_hit, row.item_ids, row.contaminated) == brute_force(
            row.text
        )


def test_decontaminate_drops_contaminated_documents_and_removes_matched_spans(spark):
    prefix = f"É😀 {generate_text(5, 400)} ("
    suffix = f") {generate_text(6, 400)}"
    texts = [
        " ".join(LONG_ITEM_WORDS),
        prefix + ", ".join(LONG_ITEM_WORDS) + suffix,
        generate_text(7),
        None,
    ]
    docs = with_extra_columns(
        create_documents_df(spark, make_document_rows(texts)),
        "contaminated",
        "document",
    )
    cleaned_df = decontaminate(docs, spark.createDataFrame(BENCHMARK))
    assert cleaned_df.columns == docs.columns
    remaining_texts = {
        doc_id: row.text for doc_id, row in collect_by_doc_id(cleaned_df).items()
    }
    assert remaining_texts == {1: prefix + suffix, 2: generate_text(7), 3: None}


def test_batch_size_grows_with_benchmark_but_stays_below_shard_size(spark):
    empty, small, medium, large = (
        batch_bytes_for(spark.range(n_items).selectExpr("repeat('word ', 200) AS text"))
        for n_items in (0, 10, 300, 10_000)
    )
    assert BATCH_BYTES == empty == small < medium < large < SHARD_BYTES


def test_empty_inputs_report_no_contamination(spark):
    benchmark = spark.createDataFrame(BENCHMARK)
    assert find_contamination(create_documents_df(spark, []), benchmark).collect() == []
    for texts, items in ((TEXTS[:3], benchmark.limit(0)), ([None, ""], benchmark)):
        results = find_contamination(
            create_documents_df(spark, make_document_rows(texts)), items
        ).collect()
        assert [(row.n_hit, row.removal_spans) for row in results] == [(0, [])] * len(
            texts
        )
