"""Shingle sets and their one-permutation MinHash signatures.

A single hash function both bins and orders the shingles, so a signature takes one pass over a text
regardless of the number of bins. Empty bins are filled by optimal densification (Shrivastava,
"Optimal Densification for Fast and Accurate Minwise Hashing", 2017).
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import pairwise

import numpy as np
import pyarrow as pa

from gridtally.llm.numerics import (
    segment_bounds,
    segment_ids,
    concat_ranges,
    run_start_mask,
)
from gridtally.llm.text import NON_SPACE, split_words

# 2**64 divided by the golden ratio, the standard Fibonacci hashing multiplier.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def combine_hashes(hash_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise into 64-bit hashes. The result is order-dependent."""
    combined = np.uint64(0)
    for hashes in hash_arrays:
        combined = (combined ^ hashes) * _MULTIPLIER
        combined ^= combined >> np.uint64(32)
    return combined


def shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order, and the per-text bounds.

    A text with fewer than ``width`` words forms a single shingle, or none if it has no words.
    """
    words = split_words(texts, NON_SPACE)
    word_counts = np.diff(words.bounds)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], width), 0)
    window_hashes = combine_hashes(
        padded[i : len(padded) - width + i] for i in range(width)
    )
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingles = window_hashes[
        concat_ranges(words.bounds[:-1] + width * np.arange(len(texts)), shingle_counts)
    ]

    bounds = segment_bounds(shingle_counts)
    for start, end in pairwise(bounds.tolist()):
        shingles[start:end].sort()
    distinct_indices = np.flatnonzero(
        run_start_mask(shingles) | run_start_mask(segment_ids(bounds))
    )
    return shingles[distinct_indices], np.searchsorted(distinct_indices, bounds)


def compute_signatures(
    shingles: np.ndarray, bounds: np.ndarray, n_bins: int, seed: int
) -> np.ndarray:
    """Return the minimum hash in each bin, with one row per set. Empty sets get zeros.

    An empty bin copies the first occupied bin in its own random probe sequence, which is the same
    for all sets. Two sets then match in any bin with probability equal to their Jaccard similarity.
    """
    bins = (shingles >> np.uint64(32)).astype(np.int64) * n_bins >> 32
    flat_bins = segment_ids(bounds) * n_bins + bins
    min_indices = np.flatnonzero(run_start_mask(flat_bins))
    signatures = np.zeros((len(bounds) - 1, n_bins), np.uint64)
    occupied = np.zeros(signatures.shape, bool)
    signatures.put(flat_bins[min_indices], shingles[min_indices])
    occupied.put(flat_bins[min_indices], True)

    probe_sequences = (
        np.random.default_rng(seed).random((n_bins, n_bins)).argsort(axis=0)
    )
    set_ids, empty_bins = np.nonzero(~occupied & (np.diff(bounds) > 0)[:, None])
    for probes in probe_sequences:
        source_bins = probes[empty_bins]
        found = occupied[set_ids, source_bins]
        signatures[set_ids[found], empty_bins[found]] = signatures[
            set_ids[found], source_bins[found]
        ]
        set_ids = set_ids[~found]
        empty_bins = empty_bins[~found]
    return signatures


def band_buckets(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Return one LSH bucket ID per set and band by hashing the band's index and bin values."""
    band_rows = signatures.reshape(len(signatures), -1, n_bands).swapaxes(0, 1)
    return combine_hashes([np.arange(n_bands, dtype=np.uint64), *band_rows])
