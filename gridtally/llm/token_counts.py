"""Exact token counts for texts of any length, using overlapping chunks.

A tokenizer needs many times a text's size in memory, so long texts are encoded in overlapping
chunks. Tokens near a chunk's edges may differ from those of the full text. Adjacent chunks are
therefore joined only at a stable boundary: one they share and that provably no token can span in
any context. If the overlap has no such boundary, it is doubled until it does or the text ends.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Collection
from functools import cached_property
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
import tokenizers
from pyspark.sql import DataFrame

from gridtally.llm.tasks import map_text_shards, records, with_struct_fields

# SentencePiece's whitespace marker.
_SPACE_MARK = "▁"


def _piece_spans_boundary(before: str, after: str, pieces: Collection[str]) -> bool:
    """Check whether any piece is a suffix of ``before`` followed by a prefix of ``after``.

    Short pieces are the most likely to match, so they are tried first.
    """
    suffixes = (before[i:] for i in reversed(range(len(before))))
    return any(
        suffix + after[: i + 1] in pieces
        for suffix in suffixes
        for i in range(len(after))
    )


class PieceTokenizer:
    """A SentencePiece tokenizer, serialised as the model file's bytes and loaded lazily."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._content)

    @cached_property
    def _pieces(self) -> frozenset[str]:
        return frozenset(self._model.id_to_piece(list(range(len(self._model)))))

    @cached_property
    def context(self) -> int:
        """The number of characters needed on each side to check whether a boundary is stable."""
        return max(map(len, self._pieces))

    def count(self, text: str) -> int:
        return len(self._model.encode_as_numpy(text))

    def token_ends(self, text: str) -> list[int]:
        return [end for _, end in self._model.encode_as_offset_mapping(text)["offsets"]]

    def is_stable(self, before: str, after: str) -> bool:
        """Check that normalisation leaves the context unchanged and no piece spans the boundary.

        Every merge yields a piece, so if none spans the boundary, the sides tokenize independently.
        """
        before, after = (side.replace(" ", _SPACE_MARK) for side in (before, after))
        plain_text = (before + after).replace(_SPACE_MARK, " ")
        is_unchanged = self._model.normalize(plain_text).endswith(before + after)
        return is_unchanged and not _piece_spans_boundary(before, after, self._pieces)


class WordTokenizer:
    """A ``tokenizers`` pipeline that pre-tokenizes into words and encodes each independently."""

    def __init__(self, content: bytes) -> None:
        self._content = content

    @cached_property
    def _model(self) -> tokenizers.Tokenizer:
        model = tokenizers.Tokenizer.from_buffer(self._content)
        model.no_truncation()
        model.no_padding()
        return model

    @cached_property
    def _added(self) -> frozenset[str]:
        return frozenset(
            token.content for token in self._model.get_added_tokens_decoder().values()
        )

    @cached_property
    def context(self) -> int:
        """The number of characters needed on each side to check whether a boundary is stable."""
        return max([2, *map(len, self._added)])

    def count(self, text: str) -> int:
        return len(self._model.encode(text, add_special_tokens=False))

    def token_ends(self, text: str) -> list[int]:
        return [
            end for _, end in self._model.encode(text, add_special_tokens=False).offsets
        ]

    def is_stable(self, before: str, after: str) -> bool:
        """Check for a pre-tokenizer split at a single space or newline between letters.

        The boundary is not stable if an added token spans it.
        """
        pre_tokenizer = self._model.pre_tokenizer
        return (
            pre_tokenizer is not None
            and after[0] in " \n"
            and (before[-1] + after[1]).isalpha()
            and pre_tokenizer.pre_tokenize_str(before[-1] + after[:2])[0][1] == (0, 1)
            and not _piece_spans_boundary(before, after, self._added)
        )


Tokenizer = PieceTokenizer | WordTokenizer


def load_tokenizer(path: str) -> Tokenizer:
    """Load a tokenizer from a ``.model`` or ``.json`` file. Only the driver needs the file."""
    loaders = {".model": PieceTokenizer, ".json": WordTokenizer}
    if Path(path).suffix not in loaders:
        raise ValueError(f"{path} is neither a .model nor a .json tokenizer")
    return loaders[Path(path).suffix](Path(path).read_bytes())


class TokenCount(NamedTuple):
    n_tokens: int
    n_chunks: int = 1
    n_widenings: int = 0


class _Chunk:
    """The tokens of ``text[start:end]``, addressed by offsets into the full text."""

    def __init__(self, tokenizer: Tokenizer, text: str, start: int, end: int) -> None:
        self.start, self.end = start, min(end, len(text))
        self._ends = tokenizer.token_ends(text[start:end])

    def tokens_up_to(self, offset: int) -> int:
        return bisect_right(self._ends, offset - self.start)

    def boundaries(self, first: int, last: int) -> set[int]:
        token_range = slice(
            bisect_left(self._ends, first - self.start), self.tokens_up_to(last)
        )
        return {self.start + end for end in self._ends[token_range]}


def count_tokens_chunked(
    text: str, tokenizer: Tokenizer, chunk_chars: int, overlap_chars: int
) -> TokenCount:
    """Count the tokens in one text, keeping two chunks in memory at a time."""
    if len(text) <= chunk_chars:
        return TokenCount(tokenizer.count(text))
    margin = tokenizer.context

    def is_stable(offset: int) -> bool:
        return tokenizer.is_stable(
            text[offset - margin : offset], text[offset : offset + margin]
        )

    left = _Chunk(tokenizer, text, 0, chunk_chars)
    overlap = overlap_chars
    n_tokens = 0
    n_chunks = 1
    n_widenings = 0
    while left.end < len(text):
        right = _Chunk(tokenizer, text, left.end - overlap, left.end + chunk_chars)
        window = (right.start + margin, left.end - margin)
        boundary = next(
            filter(
                is_stable, sorted(left.boundaries(*window) & right.boundaries(*window))
            ),
            0,
        )
        if boundary:
            n_tokens += left.tokens_up_to(boundary) - right.tokens_up_to(boundary)
            left = right
            overlap = overlap_chars
            n_chunks = n_chunks + 1
        else:
            left = _Chunk(tokenizer, text, left.start, left.end + overlap)
            overlap = 2 * overlap
            n_widenings = n_widenings + 1
    return TokenCount(n_tokens + left.tokens_up_to(len(text)), n_chunks, n_widenings)


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    chunk_chars: int = 32_768,
    overlap_chars: int = 128,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens``, plus the chunking metrics ``n_chunks`` and ``n_widenings``.

    The count matches the tokenizer library's result for the full text, excluding BOS, EOS and
    padding tokens. Null and empty texts have zero bytes and zero tokens. No shuffle is needed. All
    rows are preserved, including duplicates. Empty input gives empty output, and existing columns
    with the same names are replaced.
    """
    if not 0 < overlap_chars < chunk_chars:
        raise ValueError("the overlap must be positive and shorter than a chunk")
    tokenizer = load_tokenizer(tokenizer_path)

    def compute_text_counts(data: bytes) -> tuple[int, ...]:
        text = data.decode(errors="replace")
        return len(data), *count_tokens_chunked(
            text, tokenizer, chunk_chars, overlap_chars
        )

    def compute_shard_counts(texts: pa.Array) -> pa.Array:
        counts = np.array(
            [compute_text_counts(text) for text in texts.to_pylist()], np.int64
        )
        return records(**dict(zip(("n_bytes", *TokenCount._fields), counts.T)))

    return_type = "n_bytes long, n_tokens long, n_chunks long, n_widenings long"
    return with_struct_fields(docs, map_text_shards(compute_shard_counts, return_type))
