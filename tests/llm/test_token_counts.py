"""Check chunked token counts against the tokenizer libraries' counts for the full text."""

from __future__ import annotations

import os
import random
from functools import cache

import pytest
import sentencepiece
import tokenizers

from gridtally.llm import queries
from gridtally.llm.token_counts import (
    count_tokens,
    load_tokenizer,
    count_tokens_chunked,
)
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

TOKENIZER_FILES = (queries.TOKENIZER_FILE, "byte_bpe_50k.json", "word_bpe_49k.json")

# Synthetic fragments that stress tokenization at chunk boundaries.
TEXT_FRAGMENTS = (
    *(
        " ",
        " ",
        "   ",
        "\n",
        "\n\n",
        "\t",
        "the",
        "ing",
        "a" * 37,
        " " * 41,
        "=" * 50,
        "12345",
    ),
    *(
        "'s",
        "é",
        "e\u0301",
        "▁",
        "😀",
        "𒀀",
        "漢字",
        "<s>",
        "<|endoftext|>",
        "\0",
        " word word",
    ),
)


def get_tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=get_tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(get_tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_chunked_count_matches_full_text_count(name):
    rng = random.Random(0)
    tokenizer = load_tokenizer(get_tokenizer_path(name))
    n_splits = n_widenings = 0
    for _ in range(150):
        text = "".join(
            rng.choices(rng.sample(TEXT_FRAGMENTS, rng.randint(1, 12)), k=150)
        )
        result = count_tokens_chunked(
            text, tokenizer, rng.randint(70, 200), rng.randint(8, 64)
        )
        assert result.n_tokens == len(encoder(name)(text)), repr(text)
        n_splits = n_splits + result.n_chunks - 1
        n_widenings = n_widenings + result.n_widenings
    assert n_splits > 100 and n_widenings > 100


def test_overlap_widens_until_stable_token_boundary_is_found():
    text = generate_text(1, 200) + "a" * 5001 + generate_text(2, 3000)
    result = count_tokens_chunked(
        text, load_tokenizer(get_tokenizer_path(TOKENIZER_FILES[0])), 1000, 64
    )
    assert result.n_tokens == len(encoder(TOKENIZER_FILES[0])(text))
    assert 5 <= result.n_widenings <= 10 and result.n_chunks > 10


def test_counts_document_tokens_without_truncation(spark, tmp_path):
    texts = [
        generate_text(1, 100_000, "fr"),
        "a " * 4095 + "a",
        "a " * 4096 + "a",
        "<s></s>",
        *EDGE_CASE_TEXTS,
    ]
    rows = collect_by_doc_id(
        queries.document_tokens(
            spark, write_tables(tmp_path, make_document_rows(texts))
        )
    )
    for doc_id, text in enumerate(text or "" for text in texts):
        n_tokens = len(encoder(TOKENIZER_FILES[0])(text))
        assert rows[doc_id][:4] == (
            doc_id,
            len(text.encode()),
            n_tokens,
            n_tokens > 4096,
        )
    assert rows[0].n_chunks > 10 and (rows[1].over_limit, rows[2].over_limit) == (
        False,
        True,
    )


def test_handles_edge_case_inputs_and_rejects_unsupported_tokenizer(spark):
    docs = with_extra_columns(
        create_documents_df(spark, [document(None, "a b", None, None)] * 2), "n_tokens"
    )
    rows = count_tokens(docs, get_tokenizer_path(TOKENIZER_FILES[1])).collect()
    assert [(row.n_tokens, row["odd.name"]) for row in rows] == [(2, "extra")] * 2
    assert (
        count_tokens(
            create_documents_df(spark, []), get_tokenizer_path(TOKENIZER_FILES[0])
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="neither"):
        count_tokens(docs, get_tokenizer_path("byte_bpe_50k.tiktoken"))
