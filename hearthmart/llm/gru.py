"""A gated recurrent unit (GRU) language model in NumPy, for training and inference within a single task.

The output layer is factored into classes (Goodman, "Classes for Fast Maximum Entropy Training", 2001):
P(symbol) = P(class) * P(symbol | class). Texts are concatenated into one stream of symbols, and each
is terminated by the end symbol, which resets the hidden state when read.

Arrays hold features in rows and texts in columns, which keeps each gate contiguous.
"""

from __future__ import annotations

import math
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from hearthmart.llm.arrays import lengths_to_offsets

_SYMBOLS_PER_WINDOW = 4096
_MIN_UPDATES = 200
_MAX_GRADIENT_NORM = 1.0


class Layers(NamedTuple):
    """Per-layer weights or gradients. The last column is a bias, except in ``embedding`` and ``recurrent``."""

    embedding: np.ndarray
    inward: np.ndarray
    recurrent: np.ndarray
    classes: np.ndarray
    members: np.ndarray


class Architecture(NamedTuple):
    """Network dimensions. Symbol ``s`` is member ``s % class_size`` of class ``s // class_size``."""

    embedding: int = 16
    hidden: int = 24
    classes: int = 32
    class_size: int = 32

    @property
    def symbols(self) -> int:
        return self.classes * self.class_size

    @property
    def shapes(self) -> list[tuple[int, ...]]:
        return [
            (self.symbols, self.embedding),
            (3 * self.hidden, self.embedding + 1),
            (3 * self.hidden, self.hidden),
            (self.classes, self.hidden + 1),
            (self.classes, self.class_size, self.hidden + 1),
        ]

    def layers(self, flat: np.ndarray) -> Layers:
        """Split a flat array into per-layer views."""
        spans = pairwise(accumulate(map(math.prod, self.shapes), initial=0))
        return Layers(
            *(
                flat[start:stop].reshape(shape)
                for (start, stop), shape in zip(spans, self.shapes)
            )
        )


def _softmax(logits: np.ndarray, targets: np.ndarray, with_grad: bool) -> np.ndarray:
    """Return each column's target log probability. If ``with_grad``, overwrite ``logits`` with the loss gradient."""
    flat_indices = targets * len(targets) + np.arange(len(targets))
    logits -= logits.max(axis=0)
    target_logits = logits.take(flat_indices)
    sum_exp = np.exp(logits, out=logits).sum(axis=0)
    if with_grad:
        logits *= 1 / sum_exp
        logits.reshape(-1)[flat_indices] -= 1
    return target_logits - np.log(sum_exp)


class Network:
    """A GRU language model with its parameters stored in the flat array ``weights``."""

    def __init__(self, architecture: Architecture, end: int, weights: np.ndarray):
        self.architecture = architecture
        self.end = end
        self.weights = weights

    @classmethod
    def untrained(
        cls, architecture: Architecture, end: int, frequencies: np.ndarray, seed: int
    ) -> Network:
        """Initialize weights randomly and output biases from the symbol ``frequencies``, which must be positive."""
        size = sum(map(math.prod, architecture.shapes))
        weights = np.random.default_rng(seed).normal(0, 0.1, size).astype(np.float32)
        layers = architecture.layers(weights)
        frequencies = frequencies.reshape(architecture.classes, -1)
        layers.classes[:, -1] = np.log(frequencies.sum(axis=1) / frequencies.sum())
        layers.members[:, :, -1] = np.log(
            frequencies / frequencies.sum(axis=1, keepdims=True)
        )
        # Initialize the update gate biases to cover timescales from one symbol to dozens.
        layers.inward[architecture.hidden : 2 * architecture.hidden, -1] = np.linspace(
            -2, 3, architecture.hidden
        )
        return cls(architecture, end, weights)

    def _recur(
        self, layers: Layers, inputs: np.ndarray, state: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, list]:
        """Run a window forward. Return the states (rows ending in a bias of 1), final state and per-step cache."""
        size, (steps, batch_size) = self.architecture.hidden, inputs.shape
        embedded = np.insert(
            layers.embedding, self.architecture.embedding, 1, axis=1
        ).take(inputs, axis=0)
        state_mask = (inputs != self.end).astype(state.dtype)
        states = np.ones((steps, batch_size, size + 1), state.dtype)
        cache = []
        for step in range(steps):
            prev_state = state * state_mask[step]
            input_proj = np.dot(layers.inward, embedded[step].T)
            hidden_proj = np.dot(layers.recurrent, prev_state)
            gates = input_proj[: 2 * size]
            candidate = input_proj[2 * size :]
            gates += hidden_proj[: 2 * size]
            gates *= 0.5
            np.tanh(gates, out=gates)
            gates *= 0.5
            gates += 0.5
            candidate += gates[:size] * hidden_proj[2 * size :]
            np.tanh(candidate, out=candidate)
            state = candidate + gates[size:] * (prev_state - candidate)
            states[step, :, :size] = state.T
            cache.append(
                (
                    embedded[step],
                    state_mask[step],
                    prev_state,
                    hidden_proj[2 * size :],
                    gates,
                    candidate,
                )
            )
        return states.reshape(-1, size + 1), state, cache

    def _predict(
        self,
        layers: Layers,
        states: np.ndarray,
        targets: np.ndarray,
        grads: Layers | None = None,
    ):
        """Return target log probabilities. Given ``grads``, also fill its output layers and return state gradients."""
        classes, members = np.divmod(targets, self.architecture.class_size)
        order = np.argsort(classes.astype(np.uint16), kind="stable")
        inverse_order = np.empty_like(order)
        inverse_order[order] = np.arange(len(order))
        states = states.take(order, axis=0)
        offsets = lengths_to_offsets(np.bincount(classes)).tolist()
        runs = [
            (class_id, slice(*run))
            for class_id, run in enumerate(pairwise(offsets))
            if run[0] < run[1]
        ]
        class_logits = layers.classes @ states.T
        member_logits = np.empty(
            (self.architecture.class_size, len(states)), states.dtype
        )
        for class_id, run in runs:
            np.matmul(
                layers.members[class_id], states[run].T, out=member_logits[:, run]
            )
        with_grad = grads is not None
        log_probs = _softmax(class_logits, classes[order], with_grad) + _softmax(
            member_logits, members[order], with_grad
        )
        if not with_grad:
            return log_probs[inverse_order], None
        grads.classes[:] = class_logits @ states
        d_states = class_logits.T @ layers.classes
        for class_id, run in runs:
            grads.members[class_id] = member_logits[:, run] @ states[run]
            d_states[run] += member_logits[:, run].T @ layers.members[class_id]
        return log_probs[inverse_order], d_states.take(inverse_order, axis=0)

    def gradient(
        self, inputs: np.ndarray, targets: np.ndarray, state: np.ndarray
    ) -> tuple[float, np.ndarray, np.ndarray]:
        """Return a window's loss, gradient and final state. Backpropagation is truncated at the window's start."""
        size = self.architecture.hidden
        flat_grad = np.zeros_like(self.weights)
        layers = self.architecture.layers(self.weights)
        grads = self.architecture.layers(flat_grad)
        states, final_state, cache = self._recur(layers, inputs, state)
        log_probs, d_states = self._predict(layers, states, targets.ravel(), grads)
        d_states = d_states.reshape(*inputs.shape, -1)
        d_hidden = np.zeros_like(state)
        d_embedded = np.empty(
            (self.architecture.embedding, *inputs.shape), flat_grad.dtype
        )
        d_proj = np.empty((3 * size, inputs.shape[1]), flat_grad.dtype)
        d_reset, d_update, d_candidate = np.split(d_proj, 3)
        for step in reversed(range(len(inputs))):
            embedded, state_mask, prev_state, hidden_proj, gates, candidate = cache[
                step
            ]
            d_hidden += d_states[step, :, :size].T
            d_direct = d_hidden * gates[size:]
            np.multiply(d_hidden - d_direct, 1 - candidate * candidate, out=d_candidate)
            np.multiply(d_candidate, hidden_proj, out=d_reset)
            np.multiply(d_hidden, prev_state - candidate, out=d_update)
            d_proj[: 2 * size] *= gates * (1 - gates)
            grads.inward[:] += d_proj @ embedded
            d_embedded[:, step] = layers.inward[:, :-1].T @ d_proj
            d_candidate *= gates[:size]
            grads.recurrent[:] += d_proj @ prev_state.T
            d_hidden = (d_direct + layers.recurrent.T @ d_proj) * state_mask
        for feature, values in enumerate(d_embedded):
            grads.embedding[:, feature] = np.bincount(
                inputs.ravel(), values.ravel(), self.architecture.symbols
            )
        return -float(log_probs.sum()), flat_grad, final_state

    def trained(self, stream: np.ndarray, window: int, learning_rate: float) -> Network:
        """Return a copy trained with Adam for one epoch on ``stream``, batched with state carried across windows."""
        model = Network(self.architecture, self.end, self.weights.copy())
        batch_size = max(
            1, min(_SYMBOLS_PER_WINDOW, len(stream) // _MIN_UPDATES) // window
        )
        steps = -(-len(stream) // batch_size)
        inputs, targets = (
            np.resize(symbols, (batch_size, steps)).T.astype(np.intp, "C")
            for symbols in (np.roll(stream, 1), stream)
        )
        state = np.zeros((self.architecture.hidden, batch_size), self.weights.dtype)
        first_moment = np.zeros_like(self.weights)
        second_moment = np.zeros_like(self.weights)
        for update, start in enumerate(range(0, steps, window), start=1):
            _, gradient, state = model.gradient(
                inputs[start : start + window], targets[start : start + window], state
            )
            gradient /= max(
                window * batch_size, np.linalg.norm(gradient) / _MAX_GRADIENT_NORM
            )
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient * gradient - second_moment)
            step_size = (
                learning_rate
                * (1 - start / steps)
                * (1 - 0.99**update) ** 0.5
                / (1 - 0.9**update)
            )
            model.weights -= step_size * first_moment / (np.sqrt(second_moment) + 1e-6)
        return model

    def log_likelihoods(self, stream: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the natural log probability of each text. Texts are batched and leave the batch as they end."""
        layers = self.architecture.layers(self.weights)
        order = np.argsort(-np.diff(offsets), kind="stable")
        starts = offsets[:-1][order]
        lengths = np.diff(offsets)[order]
        totals = np.zeros(len(order))
        state = np.zeros((self.architecture.hidden, len(order)), self.weights.dtype)
        steps_done = 0
        while batch_size := np.count_nonzero(lengths > steps_done):
            steps = min(
                max(1, _SYMBOLS_PER_WINDOW // batch_size), lengths[0] - steps_done
            )
            positions = np.arange(steps_done - 1, steps_done + steps)[:, None]
            symbols = stream.take(starts[:batch_size] + positions, mode="wrap").astype(
                np.intp
            )
            states, state, _ = self._recur(layers, symbols[:-1], state[:, :batch_size])
            log_probs = self._predict(layers, states, symbols[1:].ravel())[0].reshape(
                steps, batch_size
            )
            totals[order[:batch_size]] += (
                log_probs * (positions[1:] < lengths[:batch_size])
            ).sum(axis=0, dtype=float)
            steps_done += steps
        return totals
