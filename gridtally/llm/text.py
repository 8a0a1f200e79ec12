"""Split batches of texts into words without allocating a Python object per occurrence."""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gridtally.llm.numerics import segment_bounds

# Bytes of text a task processes at a time, which bounds its memory usage.
SHARD_BYTES = 4 << 20

LOWER_CASE = bytes(range(256)).lower()


def byte_classes(*patterns: bytes) -> bytes:
    """Build a lookup table from each byte to its first matching pattern (1-based), or 0 if none."""

    def classify(byte: bytes) -> int:
        return next(
            (n for n, pattern in enumerate(patterns, 1) if re.match(pattern, byte)), 0
        )

    return bytes(classify(bytes([byte])) for byte in range(256))


NON_SPACE = byte_classes(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = byte_classes(rb"[0-9A-Za-z\x80-\xFF]")


def shards(texts: pa.Array | pa.RecordBatch, max_bytes: int = SHARD_BYTES) -> Iterator:
    """Yield shards of whole texts totalling at most ``max_bytes``.

    An oversized text gets its own shard. Record batches are sized by their first column.
    """
    column = texts.column(0) if isinstance(texts, pa.RecordBatch) else texts
    bounds = segment_bounds(pc.binary_length(column).to_numpy())
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_bytes, "right")) - 1,
        )
        yield texts.slice(start, stop - start)
        start = stop


def concat_bytes(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return the concatenated bytes of a binary array and the offsets delimiting its values."""
    if not len(texts):
        return b"", segment_bounds([])
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return data[bounds[0] : bounds[-1]].to_pybytes(), bounds - bounds[0]


class Words(NamedTuple):
    """The flattened words of a batch. The words of text ``i`` are at ``bounds[i]:bounds[i + 1]``.

    ``ids`` index into ``vocabulary``; ``starts`` and ``ends`` are byte offsets into the
    concatenated texts.
    """

    ids: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, deterministic across tasks."""
        digests = map(
            xxhash.xxh3_64_intdigest, self.vocabulary.to_numpy(zero_copy_only=False)
        )
        return np.fromiter(digests, np.uint64, len(self.vocabulary))[self.ids]


def split_words(texts: pa.Array, class_table: bytes, lower: bool = True) -> Words:
    """Split texts into maximal runs of bytes of one nonzero class, lowercasing A-Z by default."""
    data, text_bounds = concat_bytes(texts)
    class_ids = np.frombuffer(data.translate(class_table), np.uint8)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = class_ids[1:] != class_ids[:-1]
    is_boundary[text_bounds] = True
    run_bounds = np.flatnonzero(is_boundary)
    word_runs = np.flatnonzero(class_ids[run_bounds[:-1]] > 0)
    starts = run_bounds[word_runs]
    ends = run_bounds[word_runs + 1]

    separators = bytes(byte for byte in range(256) if not class_table[byte])
    packed = data.translate(LOWER_CASE if lower else None, separators)
    buffers = [None, pa.py_buffer(segment_bounds(ends - starts)), pa.py_buffer(packed)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(starts), buffers
    ).dictionary_encode()
    bounds = np.searchsorted(starts, text_bounds)
    return Words(encoded.indices.to_numpy(), encoded.dictionary, bounds, starts, ends)


def lookup_positions(words: pa.Array, vocabulary: pa.Array) -> np.ndarray:
    """Return the index of each word in ``vocabulary``, or -1 if it is missing."""
    return (
        pc.index_in(words, value_set=vocabulary.cast(words.type))
        .fill_null(-1)
        .to_numpy()
    )
