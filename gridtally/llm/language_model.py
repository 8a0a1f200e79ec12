"""Document scoring with a recurrent language model trained on the full corpus.

Each text is lowercased, split on whitespace and terminated with an end token. The most frequent
words each have a dedicated symbol in the network. All other words are hashed to shared symbols by
their first and last byte. A shared symbol's probability is divided among its words in proportion to
corpus count plus 0.5 (additive smoothing), with 0.5 reserved for unseen words. This gives an open
vocabulary: the count table grows with the corpus while the network stays small.
"""

from __future__ import annotations

import copy
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    floor,
    length,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)

from gridtally.llm.numerics import Adam, segment_ids
from gridtally.llm.recurrent import END, GatedRecurrentNetwork
from gridtally.llm.tasks import (
    Batches,
    as_bytes,
    lists,
    map_text_shards,
    records,
    sum_over_partitions,
)
from gridtally.llm.text import (
    NON_SPACE,
    SHARD_BYTES,
    Words,
    concat_bytes,
    lookup_positions,
    shards,
    split_words,
)
from gridtally.operators.joins import lookup_join, get_unique_column_name
from gridtally.sources.workspace import materialize

_SMOOTHING = 0.5

# Symbols 1 to _SHAPES are shared hash buckets. Dedicated per-word symbols come after them.
_SHAPES = 255
_LONGEST_CACHED_WORD = 48

_PARTIAL_SCORE_SCHEMA = """n_tokens long, n_known long, log_counts double, log_symbols double,
    uncached array<binary>"""


@dataclass(frozen=True)
class LanguageModelSettings:
    """Network size and training hyperparameters.

    Training runs for one epoch, split into ``slices`` disjoint subsets. For each slice, all tasks
    start from the same weights and their updates are averaged. Tasks cache the counts of at most
    ``cached_words`` short, frequent words; all other counts are joined in, with the same result.
    """

    hidden: int = 16
    classes: int = 32
    class_size: int = 32
    slices: int = 3
    lanes: int = 256
    truncation: int = 16
    learning_rate: float = 0.02
    cached_words: int = 1 << 18
    seed: int = 0


def _shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word to a shared symbol using its first and last byte."""
    data, bounds = concat_bytes(vocabulary)
    values = np.frombuffer(data, np.uint8)
    return 1 + (values[bounds[:-1]] * np.int32(37) + values[bounds[1:] - 1]) % _SHAPES


def _count_words(batches: Batches) -> Batches:
    """Yield word counts for each shard. The end token is counted as the empty word."""
    for texts in (shard for batch in batches for shard in shards(batch.column(0))):
        words = split_words(texts, NON_SPACE)
        yield pa.record_batch(
            {
                "word": pa.concat_arrays(
                    [words.vocabulary.cast(pa.binary()), pa.array([b""])]
                ),
                "shape": np.append(_shapes(words.vocabulary), END).astype(np.int32),
                "count": np.append(np.bincount(words.ids), len(texts)),
            }
        )


class Lexicon:
    """Task-local vocabulary holding the cached words and each symbol's smoothed count."""

    def __init__(
        self, cached_counts: pa.Table, shape_stats: pa.Table, n_symbols: int
    ) -> None:
        cached_counts = cached_counts.sort_by(
            [("count", "descending"), ("word", "ascending")]
        )
        self._words = cached_counts["word"].combine_chunks()
        smoothed = cached_counts["count"].to_numpy() + _SMOOTHING
        # Uncached words have index -1, which selects the trailing zero.
        self._log_counts = np.append(np.log10(smoothed), 0.0)
        dedicated_counts = smoothed[: n_symbols - _SHAPES - 1]
        self._n_own = len(dedicated_counts)

        shapes, tokens, words = (
            shape_stats[name].to_numpy() for name in ("shape", "tokens", "words")
        )
        self.n_tokens = int(tokens.sum())
        self.n_words = int(words.sum())
        self.masses = np.zeros(n_symbols)
        self.masses[: _SHAPES + 1] = _SMOOTHING
        np.add.at(self.masses, shapes, tokens + _SMOOTHING * words * (shapes != END))
        np.subtract.at(
            self.masses, _shapes(self._words[: len(dedicated_counts)]), dedicated_counts
        )
        self.masses[_SHAPES + 1 :][: len(dedicated_counts)] = dedicated_counts

    def encode(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbols of all texts, including end tokens, and each word's cache index."""
        cache_indices = lookup_positions(words.vocabulary, self._words)
        is_dedicated = (cache_indices >= 0) & (cache_indices < self._n_own)
        symbols = np.where(
            is_dedicated, _SHAPES + 1 + cache_indices, _shapes(words.vocabulary)
        )
        symbols = symbols.astype(np.min_scalar_type(len(self.masses)))
        return (
            np.insert(symbols[words.ids], words.bounds[1:], END),
            cache_indices[words.ids],
        )

    def describe(self, texts: pa.Array) -> tuple[np.ndarray, pa.StructArray]:
        """Return the encoded symbols and, per text, cached count statistics and uncached words."""
        words = split_words(texts, NON_SPACE)
        symbols, cache_indices = self.encode(words)
        uncached_positions = np.flatnonzero(cache_indices < 0)
        uncached_bounds = np.searchsorted(uncached_positions, words.bounds)
        log_counts = np.bincount(
            segment_ids(words.bounds), self._log_counts[cache_indices], len(texts)
        )
        uncached_words = words.vocabulary.take(words.ids[uncached_positions]).cast(
            pa.binary()
        )
        is_end_known = self.n_tokens > 0
        return symbols, records(
            n_known=np.diff(words.bounds - uncached_bounds) + is_end_known,
            log_counts=log_counts + is_end_known * np.log10(self.masses[END]),
            uncached=lists(uncached_words, uncached_bounds),
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model.

    ``counts`` is the materialized table of all training tokens: ``word``, ``count``, ``is_cached``.
    """

    counts: DataFrame
    lexicon: Lexicon
    network: GatedRecurrentNetwork


def fit_language_model(
    docs: DataFrame, settings: LanguageModelSettings = LanguageModelSettings()
) -> LanguageModel:
    """Count the tokens in the documents and train the network on all of them.

    Duplicate rows are counted each time. With empty input, every token is unknown. The counts are
    exact; the network weights also depend on how the documents are partitioned.
    """
    n_symbols = settings.classes * settings.class_size
    if n_symbols <= _SHAPES:
        raise ValueError(f"classes * class_size must exceed {_SHAPES}")
    texts = docs.select(as_bytes().alias("text"))
    shard_counts = texts.mapInArrow(_count_words, "word binary, shape int, count long")
    counts = materialize(
        shard_counts.groupBy("word", "shape").agg(F.sum("count").alias("count")),
        "token-counts",
    )

    # Bin counts into at most 253 log-scale levels to find frequent words without a global sort.
    fits_cache = length("word").between(1, _LONGEST_CACHED_WORD)
    level = when(fits_cache, floor(4 * log2("count")) + 1).otherwise(0)
    shape_stats = (
        counts.groupBy("shape", level.alias("level"))
        .agg(F.sum("count").alias("tokens"), count("*").alias("words"))
        .toArrow()
    )
    words_per_level = np.bincount(
        shape_stats["level"].to_numpy(), shape_stats["words"].to_numpy()
    )
    cutoff_level = int((np.cumsum(words_per_level[::-1]) > settings.cached_words).sum())
    counts = counts.select(
        "word", "count", (level >= max(cutoff_level, 1)).alias("is_cached")
    )

    lexicon = Lexicon(counts.filter("is_cached").toArrow(), shape_stats, n_symbols)
    frequencies = lexicon.masses.reshape(settings.classes, settings.class_size)
    network = GatedRecurrentNetwork(frequencies, settings.hidden, settings.seed)
    for slice_index in range(settings.slices):
        slice_texts = texts.filter(
            pmod(xxhash64("text"), settings.slices) == slice_index
        )
        learning_rate = settings.learning_rate / (slice_index + 1)
        network.flat += _mean_update(
            slice_texts, lexicon, network, learning_rate, settings
        )
    return LanguageModel(counts, lexicon, network)


def _mean_update(
    texts: DataFrame,
    lexicon: Lexicon,
    network: GatedRecurrentNetwork,
    learning_rate: float,
    settings: LanguageModelSettings,
) -> np.ndarray:
    """Train a copy of the network per partition and return the token-weighted mean update."""

    def train_partition(batches: Batches) -> np.ndarray:
        local_network = copy.deepcopy(network)
        optimizer = Adam(local_network.flat, learning_rate)
        n_tokens = 0
        for shard in (shard for batch in batches for shard in shards(batch.column(0))):
            symbols, _ = lexicon.encode(split_words(shard, NON_SPACE))
            batch_size = min(settings.lanes, 1 + len(symbols) // 2048)
            local_network.learn(symbols, optimizer, batch_size, settings.truncation)
            n_tokens += len(symbols)
        return np.append(local_network.flat - network.flat, 1) * n_tokens

    sums = sum_over_partitions(
        texts, train_partition, len(network.flat) + 1, np.float64
    )
    return sums[:-1] / max(sums[-1], 1)


def score_likelihood(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Replace each row's ``text`` with log-likelihood scores.

    ``score`` is the model's log10 probability of the full text, without truncation. ``base_score``
    is the log10 probability under a unigram model with the same smoothing. ``n_tokens`` counts the
    text's tokens, ``n_known`` those seen in training, and ``train_tokens`` all training tokens.

    A null or empty text is scored as just the end token. Duplicate rows get equal scores, empty
    input gives empty output, and input columns named like the output columns are overwritten.
    """
    lexicon, network = model.lexicon, model.network
    log_masses = np.log(np.maximum(lexicon.masses, _SMOOTHING))

    def compute_partial_scores(texts: pa.Array) -> pa.Array:
        shard_symbols, shard_stats = zip(*map(lexicon.describe, shards(texts)))
        symbols = np.concatenate(shard_symbols)
        text_stats = pa.concat_arrays(shard_stats)
        bounds = np.append(0, np.flatnonzero(symbols == END) + 1)
        log_probs = network.log_likelihoods(symbols, bounds)
        return records(
            n_tokens=np.diff(bounds),
            n_known=text_stats.field("n_known"),
            log_counts=text_stats.field("log_counts"),
            log_symbols=(log_probs - np.add.reduceat(log_masses[symbols], bounds[:-1]))
            / np.log(10),
            uncached=text_stats.field("uncached"),
        )

    # Larger shards batch more texts together, amortizing the per-step cost of the longest one.
    partial_expr = map_text_shards(
        compute_partial_scores, _PARTIAL_SCORE_SCHEMA, shard_bytes=8 * SHARD_BYTES
    )
    row_id_col, partial_col, rare_col = (
        get_unique_column_name(docs, name) for name in ("_row", "_partial", "_rest")
    )
    indexed_docs = docs.withColumns(
        {row_id_col: monotonically_increasing_id(), partial_col: partial_expr}
    )
    scored_docs = materialize(indexed_docs.drop("text"), "partial-scores")

    uncached_words = scored_docs.select(
        row_id_col, explode(f"{partial_col}.uncached").alias("word")
    )
    rare_counts = model.counts.filter("NOT is_cached").select("word", "count")
    rare_agg = struct(
        count("*").alias("n_known"),
        F.sum(log10(col("count") + _SMOOTHING)).alias("log_counts"),
    )
    rare_stats = (
        lookup_join(uncached_words, rare_counts, "word", "inner")
        .groupBy(row_id_col)
        .agg(rare_agg.alias(rare_col))
    )

    n_tokens = col(f"{partial_col}.n_tokens")
    n_known = expr(f"{partial_col}.n_known + nvl({rare_col}.n_known, 0)")
    log_counts = expr(f"{partial_col}.log_counts + nvl({rare_col}.log_counts, 0)")
    log_counts += (n_tokens - n_known) * log10(lit(_SMOOTHING))
    log_total = float(np.log10(lexicon.n_tokens + _SMOOTHING * (lexicon.n_words + 1)))
    output_columns = {
        "n_tokens": n_tokens,
        "n_known": n_known,
        "train_tokens": lit(lexicon.n_tokens).cast("bigint"),
        "base_score": log_counts - n_tokens * log_total,
        "score": log_counts + col(f"{partial_col}.log_symbols"),
    }
    return (
        scored_docs.join(rare_stats, row_id_col, "left")
        .withColumns(output_columns)
        .drop(row_id_col, partial_col, rare_col)
    )
