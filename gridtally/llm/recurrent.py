"""A gated recurrent unit (GRU) network (Cho et al., 2014) over integer token ids.

The output is a class-factored softmax: it predicts a token class, then a member of that class,
which costs two small softmaxes instead of one over the full vocabulary (Goodman, 2001).
"""

from __future__ import annotations

from itertools import pairwise
from types import SimpleNamespace

import numpy as np

from gridtally.llm.numerics import Adam, segment_bounds, named_weights, concat_ranges

# End-of-sequence token. Also the first input of the next sequence, which starts from a zero state.
END = 0

# Logits are clipped to this magnitude so their exponentials neither overflow nor all underflow.
_LOGIT_LIMIT = 60


class GatedRecurrentNetwork:
    """A GRU language model. Token ``s`` is member ``s % class_size`` of class ``s // class_size``.

    ``frequencies`` has one row per class. The untrained network predicts this unigram distribution.
    """

    def __init__(self, frequencies: np.ndarray, hidden: int, seed: int = 0) -> None:
        n_classes, class_size = frequencies.shape
        self.hidden = hidden
        # The last row of each output matrix is its bias.
        self._shapes = {
            "input": (3, frequencies.size, hidden),
            "recurrent": (3, hidden, hidden),
            "classes": (hidden + 1, n_classes),
            "members": (n_classes, hidden + 1, class_size),
        }
        weights = named_weights(self._shapes)
        rng = np.random.default_rng(seed)
        weights.input[:] = rng.normal(0, 0.1, weights.input.shape)
        # Initialise the update gate biases to cover a range of timescales, from long to short.
        weights.input[0] += np.linspace(-3, 2, hidden)
        weights.recurrent[:] = rng.normal(
            0, 0.5 / np.sqrt(hidden), weights.recurrent.shape
        )
        priors = frequencies / frequencies.sum() + 1e-12
        weights.classes[-1] = np.log(priors.sum(axis=1))
        weights.members[:, -1] = np.log(priors / priors.sum(axis=1, keepdims=True))
        self.flat = weights.flat

    def log_likelihoods(
        self, tokens: np.ndarray, bounds: np.ndarray, window: int = 4096
    ) -> np.ndarray:
        """Return the natural log-likelihood of each sequence. Sequences must end in ``END``.

        Sequences are batched by time step, longest first. About ``window`` predictions are held in
        memory at a time, and each sequence's hidden state carries over between windows.
        """
        weights = named_weights(self._shapes, self.flat)
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        n_active = np.searchsorted(-lengths[order], -np.arange(lengths.max()))
        offsets = np.arange(0, len(tokens), window)
        window_starts = np.unique(
            np.searchsorted(segment_bounds(n_active), offsets, "right") - 1
        )

        totals = np.zeros(len(lengths))
        state = np.zeros((len(lengths), self.hidden), self.flat.dtype)
        for start_step, stop_step in pairwise([*window_starts, len(n_active)]):
            batch_sizes = n_active[start_step:stop_step]
            seq_ids = order[concat_ranges(np.zeros_like(batch_sizes), batch_sizes)]
            positions = bounds[seq_ids] + np.repeat(
                np.arange(start_step, stop_step), batch_sizes
            )
            inputs = tokens[positions - 1]
            states = np.empty((len(inputs), self.hidden), state.dtype)
            for start, stop in pairwise(segment_bounds(batch_sizes).tolist()):
                gates = weights.input.take(inputs[start:stop], axis=1)
                _advance(weights, gates, state[: stop - start], states[start:stop])
                state = states[start:stop]
            output = _Output(weights, states, tokens[positions])
            totals += np.bincount(
                seq_ids[output.order], output.log_chances(), len(totals)
            )
        return totals

    def learn(
        self, tokens: np.ndarray, optimiser: Adam, batch_size: int, steps: int
    ) -> None:
        """Train for one epoch on concatenated sequences with truncated backpropagation.

        The tokens are split into ``batch_size`` parallel streams, the last of which wraps around.
        Gradients flow back at most ``steps`` tokens; the hidden state carries over between windows.
        """
        length = -(-len(tokens) // batch_size)
        inputs = np.resize(np.roll(tokens, 1), (batch_size, length)).T.copy()
        targets = np.resize(tokens, (batch_size, length)).T.copy()
        state = np.zeros((batch_size, self.hidden), self.flat.dtype)
        for t in range(0, length, steps):
            grads, state = self.gradient(
                inputs[t : t + steps], targets[t : t + steps], state
            )
            optimiser.step(grads)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the mean loss gradient and the final hidden state for a (steps, batch) window."""
        weights = named_weights(self._shapes, self.flat)
        grads = named_weights(self._shapes, np.zeros_like(self.flat))
        states = np.empty((*inputs.shape, self.hidden), state.dtype)
        cache = []
        for tokens, h_next in zip(inputs, states):
            seq_starts = np.flatnonzero(tokens == END)
            h_prev = state.copy()
            h_prev[seq_starts] = 0
            gates = weights.input.take(tokens, axis=1)
            cache.append(
                (seq_starts, h_prev, gates, _advance(weights, gates, h_prev, h_next))
            )
            state = h_next

        output = _Output(weights, states.reshape(inputs.size, -1), targets.ravel())
        d_states = output.backpropagate(grads).reshape(states.shape)
        d_inputs = np.empty((3, *states.shape), state.dtype)
        recurrent_transposed = np.ascontiguousarray(
            weights.recurrent.transpose(0, 2, 1)
        )
        d_hidden = np.zeros_like(state)
        for step in reversed(range(len(inputs))):
            seq_starts, h_prev, (update, reset, candidate), hidden_proj = cache[step]
            d_hidden += d_states[step]
            d_carry = d_hidden * update
            d_candidate = d_hidden - d_carry
            # Overwrite ``hidden_proj`` in place with its own gradient, one gate at a time.
            d_preact = np.multiply(
                d_candidate, 1 - candidate * candidate, out=d_inputs[2, step]
            )
            d_candidate_proj = d_preact * reset
            np.multiply(d_candidate, candidate - states[step], out=hidden_proj[0])
            np.multiply(
                d_candidate_proj * hidden_proj[2], reset - 1, out=hidden_proj[1]
            )
            hidden_proj[2] = d_candidate_proj
            d_inputs[:2, step] = hidden_proj[:2]
            grads.recurrent += h_prev.T @ hidden_proj
            d_hidden = sum(hidden_proj @ recurrent_transposed, d_carry)
            d_hidden[seq_starts] = 0

        indices = (
            inputs.reshape(-1, 1) * np.int64(self.hidden) + np.arange(self.hidden)
        ).ravel()
        for d_embedding, values in zip(grads.input, d_inputs):
            np.add.at(d_embedding.reshape(-1), indices, values.ravel())
        return grads.flat / inputs.size, state


def _advance(
    weights: SimpleNamespace, gates: np.ndarray, h_prev: np.ndarray, h_next: np.ndarray
) -> np.ndarray:
    """Run one GRU step into ``h_next`` and return the projection of ``h_prev`` for each gate.

    ``gates`` holds the input projections for the update gate, reset gate and candidate state, and
    is overwritten with their activations. A gate is ``1 / (1 + exp(x))``, i.e. ``sigmoid(-x)``, so
    it closes as its input grows.
    """
    hidden_proj = h_prev @ weights.recurrent
    sigmoid_gates, (update, reset, candidate) = gates[:2], gates
    sigmoid_gates += hidden_proj[:2]
    with np.errstate(over="ignore"):
        np.exp(sigmoid_gates, out=sigmoid_gates)
    sigmoid_gates += 1
    np.divide(1, sigmoid_gates, out=sigmoid_gates)
    candidate += reset * hidden_proj[2]
    np.tanh(candidate, out=candidate)
    np.subtract(h_prev, candidate, out=h_next)
    h_next *= update
    h_next += candidate
    return hidden_proj


class _Softmax:
    """Row-wise softmax with one target index per row. Overwrites ``logits`` in place."""

    def __init__(self, logits: np.ndarray, targets: np.ndarray) -> None:
        self._odds = np.exp(
            logits.clip(-_LOGIT_LIMIT, _LOGIT_LIMIT, out=logits), out=logits
        )
        self._totals = self._odds @ np.ones(logits.shape[1], logits.dtype)
        self._cells = np.arange(0, logits.size, logits.shape[1]) + targets

    def chances(self) -> np.ndarray:
        return self._odds.take(self._cells).astype(np.float64) / self._totals

    def errors(self) -> np.ndarray:
        """Return the gradient of the cross-entropy loss with respect to the logits."""
        d_logits = self._odds / self._totals[:, None]
        d_logits.reshape(-1)[self._cells] -= 1
        return d_logits


class _Output:
    """Class and member softmaxes for hidden states and targets. ``order`` sorts rows by class."""

    def __init__(
        self, weights: SimpleNamespace, states: np.ndarray, targets: np.ndarray
    ) -> None:
        self._weights = weights
        class_size = weights.members.shape[2]
        self.order = np.argsort(
            (targets // class_size).astype(np.uint16), kind="stable"
        )
        targets = targets[self.order]
        classes = targets // class_size
        self._spans = [
            slice(*span)
            for span in pairwise(segment_bounds(np.bincount(classes)).tolist())
        ]
        self._inputs = np.ones((len(states), states.shape[1] + 1), states.dtype)
        self._inputs[:, :-1] = states.take(self.order, axis=0)

        logits = np.empty((len(states), class_size), states.dtype)
        for rows, matrix in zip(self._spans, weights.members):
            np.dot(self._inputs[rows], matrix, out=logits[rows])
        self._members = _Softmax(logits, targets - classes * class_size)
        self._classes = _Softmax(self._inputs @ weights.classes, classes)

    def log_chances(self) -> np.ndarray:
        """Return the log-probability of each target token, permuted by ``order``."""
        return np.log(self._classes.chances() * self._members.chances())

    def backpropagate(self, grads: SimpleNamespace) -> np.ndarray:
        """Write the output weight gradients to ``grads`` and return the hidden state gradients."""
        d_class_logits = self._classes.errors()
        d_member_logits = self._members.errors()
        np.dot(self._inputs.T, d_class_logits, out=grads.classes)
        d_states = np.empty_like(self._inputs[:, :-1])
        for rows, matrix, d_matrix in zip(
            self._spans, self._weights.members, grads.members
        ):
            np.dot(self._inputs[rows].T, d_member_logits[rows], out=d_matrix)
            np.dot(d_member_logits[rows], matrix[:-1].T, out=d_states[rows])
        d_states += d_class_logits @ self._weights.classes[:-1].T
        inverse_order = np.empty_like(self.order)
        inverse_order[self.order] = np.arange(len(inverse_order))
        return d_states.take(inverse_order, axis=0)
