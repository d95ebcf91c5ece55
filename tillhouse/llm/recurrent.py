"""A bidirectional gated recurrent unit (GRU) network that classifies every byte of a window.

The cell follows Cho et al., "Learning Phrase Representations using RNN Encoder-Decoder" (2014).
Both directions run in the same array operations, with the backward one reading the reversed window.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

PADDING = 256
_SYMBOLS = 257


class _Step(NamedTuple):
    """GRU activations for one time step, each of shape (direction, window, unit).

    ``before`` and ``after`` are the previous and new hidden states, ``keep`` and ``reset`` are the
    update and reset gates, ``proposal`` is the candidate state, and ``recalled`` is the candidate's
    recurrent term before the reset gate is applied.
    """

    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    after: np.ndarray


class ByteTagger(NamedTuple):
    """Model weights. Inputs are byte arrays of shape (position, window), padded with ``PADDING``."""

    inputs: np.ndarray  # (gate, direction and symbol, unit)
    recurrent: np.ndarray  # (gate, direction, unit, unit)
    output: np.ndarray  # (direction, class, unit)
    bias: np.ndarray  # (class, 1)

    @classmethod
    def initial(
        cls, n_units: int, n_classes: int, rng: np.random.Generator
    ) -> "ByteTagger":
        """Initialize a tagger with small random weights."""
        inputs = rng.normal(0, 0.3, (3, 2 * _SYMBOLS, n_units))
        inputs[0] += np.linspace(-0.5, 1.5, n_units)
        # Padding saturates the update gate, so it neither changes the state nor gets a gradient.
        inputs[0, PADDING::_SYMBOLS] = 1e3
        recurrent = rng.normal(0, 0.5 / np.sqrt(n_units), (3, 2, n_units, n_units))
        output = rng.normal(0, 1 / np.sqrt(n_units), (2, n_classes, n_units))
        weights = inputs, recurrent, output, np.zeros((n_classes, 1))
        return cls(*(array.astype(np.float32) for array in weights))

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return class probabilities of shape (position, class, window)."""
        return self._softmax(self._run(_stack_bidirectional(windows)))

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> "ByteTagger":
        """Compute gradients using backpropagation through time.

        The loss is cross-entropy, averaged within each window and then across windows.
        """
        symbols = _stack_bidirectional(windows)
        steps = list(self._run(symbols))
        d_logits = self._softmax(iter(steps))
        d_logits[:, labels, np.arange(len(labels))] -= 1
        valid_mask = windows != PADDING
        d_logits *= (valid_mask / valid_mask.sum(0) / len(labels))[:, None]
        d_directional_logits = np.stack([d_logits, d_logits[::-1]], axis=1)

        d_step_outputs = d_directional_logits.mT @ self.output
        d_gates = np.empty((3, *d_step_outputs.shape), d_step_outputs.dtype)
        d_recurrent = np.zeros_like(self.recurrent)
        d_state = 0
        for position, step in reversed(list(enumerate(steps))):
            d_state = d_state + d_step_outputs[position]
            d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
            d_update = (
                d_state
                * (step.before - step.proposal)
                * 2
                * step.keep
                * (1 - step.keep)
            )
            d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
            d_gates[:, position] = d_state_proj = np.stack(
                [d_update, d_reset, d_candidate]
            )
            d_state_proj[2] *= step.reset
            d_recurrent += step.before.mT @ d_state_proj
            d_state = d_state * step.keep + (d_state_proj @ self.recurrent.mT).sum(0)

        n_units = self.inputs.shape[-1]
        flat_indices = (symbols[..., None] * n_units + np.arange(n_units)).ravel()
        d_inputs = [
            np.bincount(flat_indices, d_gate.ravel(), self.inputs[0].size)
            for d_gate in d_gates
        ]
        d_output = (
            d_directional_logits @ np.stack([step.after for step in steps])
        ).sum(0)
        d_bias = d_logits.sum((0, 2))[:, None]
        return ByteTagger(
            np.reshape(d_inputs, self.inputs.shape), d_recurrent, d_output, d_bias
        )

    def _run(self, symbols: np.ndarray) -> Iterator[_Step]:
        state = np.zeros((*symbols.shape[1:], self.inputs.shape[-1]), self.inputs.dtype)
        for step_symbols in symbols:
            input_proj = self.inputs.take(step_symbols, axis=1)
            state_proj = state @ self.recurrent
            # (1 + tanh) / 2 is a sigmoid that cannot overflow.
            gates = input_proj[:2]
            gates += state_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate = input_proj[2]
            candidate += gates[1] * state_proj[2]
            np.tanh(candidate, out=candidate)
            next_state = state - candidate
            next_state *= gates[0]
            next_state += candidate
            yield _Step(state, gates[0], gates[1], state_proj[2], candidate, next_state)
            state = next_state

    def _softmax(self, steps: Iterator[_Step]) -> np.ndarray:
        directional_logits = np.stack([self.output @ step.after.mT for step in steps])
        logits = directional_logits[:, 0] + directional_logits[::-1, 1] + self.bias
        exp_logits = np.exp(logits - logits.max(1, keepdims=True))
        return exp_logits / exp_logits.sum(1, keepdims=True)


def train(
    tagger: ByteTagger,
    batches: Iterator[tuple[np.ndarray, np.ndarray]],
    steps: int,
    rate: float,
) -> None:
    """Train ``tagger`` in place on ``steps`` batches of (windows, labels).

    Uses Adam with gradient norm clipping and a learning rate that decays linearly from ``rate``.
    """
    first_moments = [np.zeros_like(weights) for weights in tagger]
    second_moments = [np.zeros_like(weights) for weights in tagger]
    for step in range(1, steps + 1):
        gradients = tagger.gradients(*next(batches))
        norm = max(1.0, np.sqrt(sum((gradient**2).sum() for gradient in gradients)))
        step_size = (
            rate * (1 - (step - 1) / steps) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for weights, gradient, m, v in zip(
            tagger, gradients, first_moments, second_moments
        ):
            m += 0.1 * (gradient / norm - m)
            v += 0.01 * ((gradient / norm) ** 2 - v)
            weights -= step_size * m / (np.sqrt(v) + 1e-6)


def _stack_bidirectional(windows: np.ndarray) -> np.ndarray:
    return np.stack([windows, windows[::-1] + _SYMBOLS], axis=1).astype(np.intp)
