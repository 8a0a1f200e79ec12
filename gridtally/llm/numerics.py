"""NumPy utilities shared by the operators."""

from __future__ import annotations

import math
from collections.abc import Mapping
from types import SimpleNamespace

import numpy as np


def segment_bounds(sizes: np.ndarray) -> np.ndarray:
    """Return offsets of consecutive segments: segment ``i`` is ``bounds[i]:bounds[i + 1]``."""
    return np.concatenate(([0], np.cumsum(sizes, dtype=np.int64)))


def segment_ids(bounds: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + size - 1``."""
    bounds = segment_bounds(sizes)
    return np.repeat(starts - bounds[:-1], sizes) + np.arange(bounds[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)


def sigmoid(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return 1 / (1 + np.exp(-values))


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert each column of logits to a probability distribution."""
    weights = np.exp(logits - logits.max(axis=0))
    weights /= weights.sum(axis=0)
    return weights


def named_weights(
    shapes: Mapping[str, tuple[int, ...]], flat: np.ndarray | None = None
) -> SimpleNamespace:
    """Return named views with the given shapes into the buffer ``flat`` (zeros by default)."""
    bounds = segment_bounds([math.prod(shape) for shape in shapes.values()])
    flat = np.zeros(bounds[-1], np.float32) if flat is None else flat
    parts = zip(shapes.items(), np.split(flat, bounds[1:-1]))
    return SimpleNamespace(
        flat=flat, **{name: part.reshape(shape) for (name, shape), part in parts}
    )


class Adam:
    """Adam optimiser (Kingma and Ba, 2015). Updates ``weights`` in place."""

    def __init__(self, weights: np.ndarray, rate: float) -> None:
        self._weights = weights
        self._rate = rate
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._steps = 0

    def step(self, gradient: np.ndarray) -> None:
        self._steps += 1
        # The epsilon stops moments with zero gradient from decaying into slow subnormal floats.
        gradient = gradient + 1e-15
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        step_size = (
            self._rate * math.sqrt(1 - 0.99**self._steps) / (1 - 0.9**self._steps)
        )
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-7)
