"""An FM-index (Ferragina and Manzini, 2000) with batched pattern search."""

from __future__ import annotations

import numpy as np

from gridtally.llm.numerics import segment_bounds, run_start_mask


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Return suffix start positions in lexicographic order. The last symbol must be the only 0.

    Uses prefix doubling, re-sorting only the suffixes that are still tied on each pass.
    """
    size = len(symbols)
    base = max(size, int(symbols.max()) + 1)
    order = np.arange(size)
    ranks = symbols.astype(np.int64)
    tied, prefix_len = np.arange(size), 1
    while len(tied):
        suffixes = order[tied]
        keys = ranks[suffixes] * base + ranks.take(suffixes + prefix_len, mode="clip")
        sort_idx = np.argsort(keys)
        order[tied] = suffixes = suffixes[sort_idx]
        is_run_start = run_start_mask(keys[sort_idx])
        ranks[suffixes] = np.maximum.accumulate(tied * is_run_start)
        tied = tied[~(is_run_start & np.append(is_run_start[1:], True))]
        prefix_len *= 2
    return order


class RankBitVector:
    """A packed bit vector with constant-time rank queries (set bits before a position)."""

    def __init__(self, bits: np.ndarray) -> None:
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._ones_before = segment_bounds(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        word_idx = positions >> 6
        mask = (np.uint64(1) << (positions & 63).astype(np.uint64)) - 1
        return self._ones_before[word_idx] + np.bitwise_count(
            self._words[word_idx] & mask
        )


class WaveletTree:
    """A wavelet tree with one level per symbol bit. Each level's nodes are stored contiguously."""

    def __init__(self, sequence: np.ndarray) -> None:
        depth = int(sequence.max()).bit_length()
        counts = np.bincount(sequence, minlength=1 << depth)
        self._smaller = segment_bounds(counts)
        leaves = np.repeat(np.arange(1 << depth, dtype=sequence.dtype), counts)
        self._levels: list[tuple[int, RankBitVector]] = []
        for bit in (1 << shift for shift in reversed(range(depth))):
            right_src_mask = sequence & bit != 0
            right_dst_mask = leaves & bit != 0
            self._levels.append((bit, RankBitVector(right_src_mask)))
            children = np.empty_like(sequence)
            children[right_dst_mask] = sequence.compress(right_src_mask)
            children[~right_dst_mask] = sequence.compress(~right_src_mask)
            sequence = children

    def sorted_rank(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Return the LF-mapping: the count of all smaller symbols plus preceding equal ones.

        ``symbols`` defaults to the symbol stored at each position.
        """
        node = np.zeros_like(positions)
        for bit, level in self._levels:
            is_right = level.at(positions) if symbols is None else symbols & bit != 0
            n_ones = level.rank(positions) - level.rank(self._smaller[node])
            node = node + is_right * bit
            positions = np.where(
                is_right, self._smaller[node] + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """The Burrows-Wheeler transform of positive integer symbols, with a sampled suffix array."""

    def __init__(self, text: np.ndarray, sample_interval: int = 8) -> None:
        text = np.append(text, 0).astype(np.int32)
        suffix_array = build_suffix_array(text)
        is_sampled = suffix_array % sample_interval == 0
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1])
        self._sampled = RankBitVector(is_sampled)
        self._samples = suffix_array[is_sampled]

    def search(
        self, symbols: np.ndarray, ends: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the first row and match count for each pattern ``symbols[end - length:end]``.

        Uses backward search, one symbol at a time. Symbol 0 represents any symbol not in the text.
        """
        low = np.zeros(len(ends), np.int64)
        high = np.full(len(ends), self._size)
        for offset in range(1, lengths.max(initial=0) + 1):
            active = np.flatnonzero((low < high) & (lengths >= offset))
            query_symbols = symbols[ends[active] - offset]
            high[active[query_symbols == 0]] = 0
            active = active[query_symbols > 0]
            query_symbols = query_symbols[query_symbols > 0]
            low[active] = self._transform.sorted_rank(low[active], query_symbols)
            high[active] = self._transform.sorted_rank(high[active], query_symbols)
        return low, np.maximum(high - low, 0)

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's text position by following the LF-mapping to a sampled row."""
        positions = np.zeros(len(rows), np.int64)
        pending = np.arange(len(rows))
        while len(pending):
            is_sampled = self._sampled.at(rows)
            positions[pending[is_sampled]] += self._samples[
                self._sampled.rank(rows[is_sampled])
            ]
            pending = pending[~is_sampled]
            rows = self._transform.sorted_rank(rows[~is_sampled])
            positions[pending] += 1
        return positions
