"""Detect and remove benchmark passages in training documents.

Each task builds a word-level FM-index over one shard of documents at a time and looks up every
benchmark n-gram in it. Matching is exact, and the corpus is never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    concat,
    expr,
    flatten,
    length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from gridtally.llm.fm_index import FmIndex
from gridtally.llm.numerics import segment_bounds, segment_ids, concat_ranges
from gridtally.llm.spans import SPANS_TYPE, covered_length, merge_spans, replace_spans
from gridtally.llm.tasks import (
    as_bytes,
    lists,
    map_text_shards,
    records,
    with_struct_fields,
)
from gridtally.llm.text import (
    ALPHANUMERIC,
    SHARD_BYTES,
    Words,
    concat_bytes,
    lookup_positions,
    split_words,
)
from gridtally.operators.joins import get_unique_column_name
from gridtally.sources.workspace import materialize
from gridtally.task_size import BATCH_BYTES

# Terminates each document in the index. Word symbols start above this value.
_SEPARATOR = 1

_MATCH_SCHEMA = (
    f"n_words long, word_spans {SPANS_TYPE}, spans {SPANS_TYPE}, item_ids array<string>"
)


@dataclass(frozen=True)
class ContaminationRule:
    """Flags a document if benchmark n-grams cover at least ``percent`` percent of its words.

    ``window`` is the n-gram length in words. Each task receives at most roughly ``block_bytes`` of
    benchmark text. A larger benchmark takes multiple passes over the corpus, with the same result.
    """

    window: int = 13
    percent: int = 5
    block_bytes: int = 8 << 20


class NgramIndex:
    """An inverted index from distinct n-grams to the benchmark items that contain them."""

    def __init__(self, items: pa.Table, width: int) -> None:
        words = split_words(items["text"].combine_chunks(), ALPHANUMERIC)
        self._ids = words.ids
        self._vocabulary = words.vocabulary
        self._item_ids = items["item_id"].combine_chunks()

        word_counts = np.diff(words.bounds)
        widths = np.minimum(word_counts, width)
        ngram_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
        item_idx = segment_ids(segment_bounds(ngram_counts))
        ends = concat_ranges(words.bounds[:-1] + widths, ngram_counts)
        lengths = widths[item_idx]

        # Assign identical n-grams the same ID, refining the IDs one word at a time.
        ngram_ids = np.zeros(len(ends), np.int64)
        for offset in range(1, width + 1):
            word = np.where(
                lengths >= offset, words.ids[ends - np.minimum(offset, lengths)] + 1, 0
            )
            keys = ngram_ids * (len(words.vocabulary) + 1) + word
            _, first_idx, ngram_ids = np.unique(
                keys, return_index=True, return_inverse=True
            )
        self._ends = ends[first_idx]
        self._lengths = lengths[first_idx]
        ngram_ids, self._holders = _distinct_pairs(ngram_ids, item_idx)
        self._holder_bounds = segment_bounds(np.bincount(ngram_ids))

    def find(self, texts: pa.Array) -> pa.Array:
        """Index a shard of documents and return the n-gram matches for each document."""
        words = split_words(texts, ALPHANUMERIC)
        index = FmIndex(
            np.insert(words.ids + _SEPARATOR + 1, words.bounds[1:], _SEPARATOR)
        )
        vocab_idx = lookup_positions(self._vocabulary, words.vocabulary)
        symbols = np.where(vocab_idx < 0, 0, vocab_idx + _SEPARATOR + 1)[self._ids]

        first_rows, counts = index.search(symbols, self._ends, self._lengths)
        ngram_ids = segment_ids(segment_bounds(counts))
        positions = index.locate(concat_ranges(first_rows, counts))
        doc_idx = (
            np.searchsorted(
                words.bounds + np.arange(len(texts) + 1), positions, "right"
            )
            - 1
        )

        # Merge spans before removing separators so that no span crosses a document boundary.
        starts = np.sort(positions)
        ends = np.sort(positions + self._lengths[ngram_ids])
        is_start = np.append(True, starts[1:] > ends[:-1])[: len(starts)]
        span_doc_idx = np.sort(doc_idx)[is_start]
        starts = starts[is_start] - span_doc_idx
        ends = ends[np.roll(is_start, -1)] - span_doc_idx
        return records(
            n_words=np.diff(words.bounds),
            **_spans(texts, words, span_doc_idx, starts, ends),
            item_ids=self._items(doc_idx, ngram_ids, len(texts)),
        )

    def _items(
        self, doc_idx: np.ndarray, ngram_ids: np.ndarray, n_docs: int
    ) -> pa.Array:
        doc_idx, ngram_ids = _distinct_pairs(doc_idx, ngram_ids)
        counts = np.diff(self._holder_bounds)[ngram_ids]
        item_idx = self._holders[concat_ranges(self._holder_bounds[ngram_ids], counts)]
        doc_idx, item_idx = _distinct_pairs(np.repeat(doc_idx, counts), item_idx)
        return lists(
            self._item_ids.take(item_idx),
            np.searchsorted(doc_idx, np.arange(n_docs + 1)),
        )


def _distinct_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    return np.divmod(np.unique((major << 32) + minor), 1 << 32)


def _spans(
    texts: pa.Array,
    words: Words,
    doc_idx: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> dict[str, pa.Array]:
    """Convert shard-level word spans to document-relative word and code point offsets."""
    data, text_bounds = concat_bytes(texts)
    continuations = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 == 0x80)
    bounds = np.searchsorted(doc_idx, np.arange(len(texts) + 1))

    def to_code_points(byte_offsets: np.ndarray) -> np.ndarray:
        return byte_offsets - np.searchsorted(continuations, byte_offsets)

    def to_relative_spans(
        origin: np.ndarray, start: np.ndarray, end: np.ndarray
    ) -> pa.Array:
        return lists(
            records(start=np.int32(start - origin), end=np.int32(end - origin)), bounds
        )

    byte_offsets = (text_bounds[doc_idx], words.starts[starts], words.ends[ends - 1])
    return {
        "word_spans": to_relative_spans(words.bounds[doc_idx], starts, ends),
        "spans": to_relative_spans(*map(to_code_points, byte_offsets)),
    }


def batch_bytes_for(benchmark: DataFrame) -> int:
    """Return the search batch size in bytes, for use with ``limit_arrow_batch_size``.

    Every n-gram is looked up in every batch, so a batch should be several times the benchmark size.
    The row that exceeds the limit is still part of the batch and should fit in the same shard.
    """
    benchmark_bytes = benchmark.agg(F.sum(length(as_bytes()))).first()[0] or 0
    return min(max(BATCH_BYTES, 8 * benchmark_bytes), SHARD_BYTES * 7 // 8)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``contaminated``, ``item_ids`` and ``removal_spans``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lower-cased. A word
    is a hit if it is part of an n-gram found in ``benchmark`` (``item_id``, ``text``); an item
    shorter than ``rule.window`` is a single n-gram. ``item_ids`` lists the matched items as sorted
    strings, and ``removal_spans`` holds the merged spans of matched words, in code points.

    Null and empty texts have no words and match nothing. Benchmark items are deduplicated. Items
    with a null ID still match but are not listed. A very long text is indexed as its own shard.
    All rows are preserved, including duplicates. Either input may be empty, and output columns
    overwrite input columns of the same name.
    """
    items = benchmark.select(
        col("item_id").cast("string"), as_bytes().alias("text")
    ).distinct()
    benchmark_bytes = items.agg(F.sum(length("text"))).first()[0] or 0
    n_blocks = benchmark_bytes // rule.block_bytes + 1

    matches_col = get_unique_column_name(docs, "_found")
    df, matches = docs, array()
    for block_idx in range(n_blocks):
        if block_idx:
            df = materialize(df, "searched")
            matches = col(matches_col)
        block = items.filter(pmod(xxhash64("item_id", "text"), n_blocks) == block_idx)
        ngram_index = NgramIndex(block.toArrow(), rule.window)
        matches = concat(
            matches, array(map_text_shards(ngram_index.find, _MATCH_SCHEMA))
        )
        df = with_struct_fields(df, struct(matches.alias(matches_col)))

    item_ids = array_compact(array_distinct(flatten(f"{matches_col}.item_ids")))
    output_cols = {
        "n_words": col(f"{matches_col}.n_words")[0],
        "n_hit": covered_length(flatten(f"{matches_col}.word_spans")),
        "item_ids": sort_array(item_ids),
        "removal_spans": merge_spans(flatten(f"{matches_col}.spans")),
    }
    is_contaminated = expr(f"n_hit > 0 AND 100 * n_hit >= {rule.percent} * n_words")
    return (
        df.withColumns(output_cols)
        .withColumn("contaminated", is_contaminated)
        .drop(matches_col)
    )


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Drop contaminated documents and remove matched spans from the rest, keeping the same columns.

    Documents without a match, including those with null text, pass through unchanged.
    """
    wrapped = docs.select(struct("*").alias("document"), "text")
    cleaned_text = replace_spans(col("text"), col("removal_spans"), "")
    return (
        find_contamination(wrapped, benchmark, rule)
        .filter("NOT contaminated")
        .select(col("document").withField("text", cleaned_text).alias("document"))
        .select("document.*")
    )
