"""Document quality classifier based on random-indexing word vectors.

Every word has a sparse random index vector, and its context vector is the sum of the index vectors
of its neighbours across the corpus (Sahlgren, "An Introduction to Random Indexing", 2005). Word
vectors are pooled per document, and a two-layer network maps the pooled vector to a probability,
calibrated by temperature scaling (Guo et al., "On Calibration of Modern Neural Networks", 2017).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, lit, struct, xxhash64

from gridtally.llm.numerics import (
    Adam,
    named_weights,
    segment_ids,
    sigmoid,
    normalize_rows,
)
from gridtally.llm.tasks import (
    Batches,
    as_bytes,
    lists,
    map_text_shards,
    sum_over_partitions,
    with_struct_fields,
)
from gridtally.llm.text import byte_classes, shards, split_words

# Punctuation runs count as tokens and case is preserved, as both are strong quality signals.
_TOKENS = byte_classes(rb"[0-9A-Za-z\x80-\xFF]", rb"[!-~]", rb"\n")

# The non-zero entries of an index vector.
_SIGNS = (1, 1, -1, -1)


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters for the quality model.

    Words are hashed into ``buckets`` vectors, so the model size is independent of the corpus size.
    Word vectors are learned from all documents. The network uses at most ``max_examples`` labelled
    documents, sampled by id hash, of which 20% are held out for temperature calibration.
    """

    buckets: int = 1 << 15
    dimensions: int = 64
    window: int = 1
    hidden: int = 32
    max_examples: int = 40_000
    steps: int = 3000
    weight_decay: float = 3e-3
    seed: int = 0


class WordVectors:
    """Hashed word embeddings, each the sum of its normalised index and context vectors."""

    def __init__(self, settings: QualitySettings) -> None:
        self.shape = (settings.buckets, settings.dimensions)
        self.n_features = 2 * settings.dimensions + 5
        self._window = settings.window
        rng = np.random.default_rng(settings.seed)
        self._entries = rng.integers(
            settings.dimensions, size=(len(_SIGNS), settings.buckets)
        )
        self.vectors: np.ndarray | None = None

    def _rows(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_words(texts, _TOKENS, lower=False)
        return (words.hashes() % self.shape[0]).astype(np.int64), words.bounds

    def contexts(self, batches: Batches) -> np.ndarray:
        """Sum the index vectors in each word's context window, without crossing text boundaries."""
        sums = np.zeros(self.shape, np.int64).ravel()
        for texts in (shard for batch in batches for shard in shards(batch.column(0))):
            word_ids, bounds = self._rows(texts)
            text_ids = segment_ids(bounds)
            for distance in range(1, self._window + 1):
                same_text = text_ids[distance:] == text_ids[:-distance]
                left = word_ids[:-distance][same_text]
                right = word_ids[distance:][same_text]
                row_offsets = np.concatenate((left, right)) * self.shape[1]
                neighbours = np.concatenate((right, left))
                for sign, columns in zip(_SIGNS, self._entries):
                    np.add.at(sums, row_offsets + columns[neighbours], sign)
        return sums

    def set_contexts(self, sums: np.ndarray) -> None:
        index = np.zeros(self.shape)
        for sign, columns in zip(_SIGNS, self._entries):
            index[np.arange(len(index)), columns] += sign
        self.vectors = (
            normalize_rows(index) + normalize_rows(sums.reshape(self.shape))
        ).astype(np.float32)

    def pooled(self, texts: pa.Array) -> np.ndarray:
        """Return per-text features: word vector mean and std, length, diversity and repeat rate."""
        all_word_ids, bounds = self._rows(texts)
        features = np.zeros((len(texts), self.n_features), np.float32)
        for feature_row, word_ids in zip(
            features, np.split(all_word_ids, bounds[1:-1])
        ):
            if len(word_ids):
                unique_ids, counts = np.unique(word_ids, return_counts=True)
                vectors = self.vectors[unique_ids]
                freqs = np.float32(counts / len(word_ids))
                mean = freqs @ vectors
                std = np.sqrt(freqs @ np.square(vectors - mean))
                word_stats = np.log(
                    [
                        len(word_ids),
                        len(counts) / len(word_ids),
                        freqs.max(),
                        freqs @ freqs,
                    ]
                )
                repeat_rate = np.count_nonzero(word_ids[1:] == word_ids[:-1]) / len(
                    word_ids
                )
                feature_row[:] = np.concatenate((mean, std, word_stats, [repeat_rate]))
        return features


class QualityNetwork:
    """Binary classifier with standardised inputs, one hidden ReLU layer and temperature scaling."""

    def __init__(
        self, features: np.ndarray, labels: np.ndarray, settings: QualitySettings
    ) -> None:
        n_inputs = features.shape[1]
        n_hidden = settings.hidden
        self._shapes = dict(
            first=(n_inputs, n_hidden), shift=(n_hidden,), last=(n_hidden,), bias=()
        )
        self._weights = named_weights(self._shapes)
        self._centre = 0.0
        self._scale = 1.0
        self.temperature = 1.0
        if len(labels):
            self._centre = features.mean(axis=0)
            self._scale = features.std(axis=0) + 1e-3
            is_calibration = np.arange(len(labels)) % 5 == 4
            self._train(features[~is_calibration], labels[~is_calibration], settings)
            if is_calibration.any():
                logits = self._layers(features[is_calibration])[-1]
                self.temperature = fit_temperature(logits, labels[is_calibration])

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(self._layers(features.astype(np.float64))[-1] / self.temperature)

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        inputs = (features - self._centre) / self._scale
        hidden = np.maximum(inputs @ self._weights.first + self._weights.shift, 0)
        return inputs, hidden, hidden @ self._weights.last + self._weights.bias

    def _train(
        self, features: np.ndarray, labels: np.ndarray, settings: QualitySettings
    ) -> None:
        rng = np.random.default_rng(settings.seed)
        weights = self._weights
        grads = named_weights(self._shapes)
        weights.flat[:] = rng.normal(0, features.shape[1] ** -0.5, len(weights.flat))
        optimiser = Adam(weights.flat, rate=1e-3)
        for batch in rng.integers(len(labels), size=(settings.steps, 256)):
            inputs, hidden, logits = self._layers(features[batch])
            grad_logits = (sigmoid(logits) - labels[batch]) / len(batch)
            grad_hidden = np.outer(grad_logits, weights.last) * (hidden > 0)
            grads.first[:], grads.shift[:] = inputs.T @ grad_hidden, grad_hidden.sum(
                axis=0
            )
            grads.last[:], grads.bias[...] = grad_logits @ hidden, grad_logits.sum()
            optimiser.step(grads.flat + settings.weight_decay * weights.flat)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Grid search for the temperature in [1/8, 8] that minimises the log loss.

    Labels are Laplace-smoothed to avoid overconfidence on a few easy examples.
    """
    targets = (labels * len(labels) + 1) / (len(labels) + 2)
    temperatures = np.geomspace(1 / 8, 8, 121)
    scaled = logits / temperatures[:, None]
    return float(
        temperatures[(np.logaddexp(0, scaled) - targets * scaled).sum(axis=1).argmin()]
    )


@dataclass(frozen=True)
class QualityModel:
    vectors: WordVectors
    network: QualityNetwork

    def scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.network.probabilities(self.vectors.pooled(texts)).round(12)
        )


def fit_quality_model(
    docs: DataFrame, labels: DataFrame, settings: QualitySettings = QualitySettings()
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id``, ``quality`` 0 or 1).

    Labels that are null or match no document are ignored, and multiple labels for one document are
    averaged. With no training examples, the model scores every document 0.5.
    """
    vectors = WordVectors(settings)
    flat_size = settings.buckets * settings.dimensions
    vectors.set_contexts(
        sum_over_partitions(
            docs.select(as_bytes()), vectors.contexts, flat_size, np.int64
        )
    )

    def extract_features(texts: pa.Array) -> pa.Array:
        return lists(
            vectors.pooled(texts).ravel(),
            np.arange(len(texts) + 1) * vectors.n_features,
        )

    sample_keys = (xxhash64("doc_id", lit(settings.seed)), "doc_id")
    sampled_labels = (
        labels.filter("quality IN (0, 1) AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(avg("quality").cast("float").alias("quality"))
        .orderBy(*sample_keys)
        .limit(settings.max_examples)
    )
    examples = (
        docs.select("doc_id", "text")
        .join(broadcast(sampled_labels), "doc_id")
        .select(
            "doc_id",
            "quality",
            map_text_shards(extract_features, "array<float>").alias("features"),
        )
        .groupBy(sample_keys[0].alias("draw"), "quality")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("draw")
    )
    features = examples["features"].combine_chunks().flatten().to_numpy()
    features = features.reshape(-1, vectors.n_features)
    return QualityModel(
        vectors, QualityNetwork(features, examples["quality"].to_numpy(), settings)
    )


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the predicted probability of label 1 for the full text, without a shuffle.

    Null or empty texts are scored as the zero vector, and long texts are not truncated. Identical
    texts get the same score, duplicate rows are preserved, empty input gives empty output, and an
    existing ``score`` column is overwritten.
    """
    return with_struct_fields(
        docs, struct(map_text_shards(model.scores, "double").alias("score"))
    )
