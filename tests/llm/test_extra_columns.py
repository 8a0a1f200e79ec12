"""Test that operators preserve pass-through input columns, regardless of their names."""

from __future__ import annotations

import os

import pytest

from gridtally.llm.decontamination import decontaminate, find_contamination
from gridtally.llm.language_id import keep_identified
from gridtally.llm.language_model import fit_language_model, score_likelihood
from gridtally.llm.mixing import mix_sources
from gridtally.llm.near_duplicates import drop_near_duplicates
from gridtally.llm.quality import fit_quality_model, score_quality
from gridtally.llm.queries import TOKENIZER_FILE
from gridtally.llm.secret_scan import find_secrets, redact_secrets
from gridtally.llm.token_counts import count_tokens
from tests.llm.corpus import (
    document,
    create_documents_df,
    generate_text,
    with_extra_columns,
)

# The operators' internal column names, some with different casing, plus two that need quoting.
EXTRA_COLUMN_NAMES = (
    *("_record", "_record_", "_found", "_document", "_SECRETS", "_KEY_HASH"),
    *("_row", "_partial", "_rest", "_source", "meta.url", "two words"),
)


def _create_benchmark_df(docs):
    return docs.selectExpr("doc_id AS item_id", "'found in no document' AS text")


OPERATORS = {
    "score_quality": lambda docs: score_quality(
        docs,
        fit_quality_model(docs, docs.selectExpr("doc_id", "doc_id % 2 AS quality")),
    ),
    "score_likelihood": lambda docs: score_likelihood(docs, fit_language_model(docs)),
    "find_contamination": lambda docs: find_contamination(
        docs, _create_benchmark_df(docs)
    ),
    "decontaminate": lambda docs: decontaminate(docs, _create_benchmark_df(docs)),
    "drop_near_duplicates": drop_near_duplicates,
    "count_tokens": lambda docs: count_tokens(
        docs, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    ),
    "mix_sources": lambda docs: mix_sources(docs).filter("epoch = 0"),
    "keep_identified": keep_identified,
    "find_secrets": find_secrets,
    "redact_secrets": redact_secrets,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_preserves_input_columns_that_collide_with_internal_columns(spark, name):
    docs = with_extra_columns(
        create_documents_df(
            spark, [document(n, generate_text(n, 30)) for n in range(4)]
        ),
        *EXTRA_COLUMN_NAMES,
    )
    rows = [row.asDict() for row in OPERATORS[name](docs).collect()]
    extra_values = [
        {column: row.get(column) for column in EXTRA_COLUMN_NAMES} for row in rows
    ]
    assert extra_values == [dict.fromkeys(EXTRA_COLUMN_NAMES, "extra")] * 4
