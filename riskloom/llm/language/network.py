"""A bidirectional GRU (Cho et al., 2014) that predicts class probabilities for every byte.

Batches are ``symbols`` arrays of shape (position, sequence), padded with ``PAD_ID``.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np

from riskloom.llm.batches import RaggedArray

PAD_ID = 256

_DIRECTIONS = (slice(None), slice(None, None, -1))
# Saturates the update gate, so the hidden state passes through unchanged with zero gradient and padding has no effect.
_GATE_SATURATION = 30.0
_ADAM_BETAS = (0.9, 0.99)


@dataclass(frozen=True)
class TrainingConfig:
    """Hyperparameters for Adam training, with a learning rate that decays linearly to 0.

    Each batch holds ``batch_size`` snippets of ``snippet_bytes`` bytes.
    """

    hidden_size: int = 8
    steps: int = 300
    batch_size: int = 64
    snippet_bytes: int = 48
    learning_rate: float = 0.03
    seed: int = 0


class _StepCache(NamedTuple):
    before: np.ndarray
    keep: np.ndarray
    reset: np.ndarray
    recalled: np.ndarray
    proposal: np.ndarray
    state: np.ndarray


class BidirectionalGru(NamedTuple):
    """The weights of a bidirectional GRU. Axis 0 of every array except ``bias`` is the direction.

    Axis 1 of ``embedding`` and ``recurrence`` indexes the update gate, reset gate and candidate state.
    """

    embedding: np.ndarray
    recurrence: np.ndarray
    readout: np.ndarray
    bias: np.ndarray

    @classmethod
    def random(cls, n_classes: int, hidden_size: int, rng: np.random.Generator) -> Self:
        shapes = (
            (2, 3, PAD_ID + 1, hidden_size),
            (2, 3, hidden_size, hidden_size),
            (2, n_classes, hidden_size),
        )
        embedding, recurrence, readout = (
            rng.standard_normal(shape, np.float32) / hidden_size**0.5
            for shape in shapes
        )
        embedding[:, 0] += 0.5
        embedding[:, 0, PAD_ID] = _GATE_SATURATION
        return cls(
            embedding, recurrence / 2, readout, np.zeros((n_classes, 1, 1), np.float32)
        )

    @classmethod
    def train(
        cls,
        texts: RaggedArray,
        labels: np.ndarray,
        n_classes: int,
        config: TrainingConfig,
    ) -> Self:
        """Train a network to predict each text's label at every byte. Texts must be non-empty."""
        rng = np.random.default_rng(config.seed)
        network = cls.random(n_classes, config.hidden_size, rng)
        first_moments, second_moments = (
            [np.zeros_like(weights) for weights in network] for _ in _ADAM_BETAS
        )
        for step in range(1, config.steps + 1):
            indices = rng.integers(len(texts), size=config.batch_size)
            gradients = network.gradients(
                _sample_snippets(texts, indices, config.snippet_bytes, rng),
                labels[indices],
            )
            learning_rate = config.learning_rate * (1 - (step - 1) / config.steps)
            m_rate, v_rate = ((1 - beta) / (1 - beta**step) for beta in _ADAM_BETAS)
            for weights, gradient, m, v in zip(
                network, gradients, first_moments, second_moments, strict=True
            ):
                m += m_rate * (gradient - m)
                v += v_rate * (gradient**2 - v)
                weights -= learning_rate * m / (np.sqrt(v) + 1e-8)
        return network

    def probabilities(self, symbols: np.ndarray) -> np.ndarray:
        """Return probabilities of shape (class, position, sequence), with zeros at padded positions."""
        return self.read(symbols, self.blank_states(symbols.shape[1]))[0]

    def read(
        self, symbols: np.ndarray, initial_states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a forward pass from ``initial_states`` and return the probabilities and final hidden states."""
        states = [
            np.stack([step.state for step in self._run(d, symbols, initial_states[d])])
            for d in (0, 1)
        ]
        return self._classify(states, symbols), np.stack(
            [hidden[-1] for hidden in states]
        )

    def blank_states(self, n_sequences: int) -> np.ndarray:
        """Return zero initial states of shape (direction, sequence, hidden unit)."""
        return np.zeros(
            (2, n_sequences, self.embedding.shape[-1]), self.embedding.dtype
        )

    def final_state(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> np.ndarray:
        """Return each sequence's final hidden state in one direction, starting from ``state``."""
        return deque(self._run(direction, symbols, state), maxlen=1)[0].state

    def gradients(self, symbols: np.ndarray, labels: np.ndarray) -> Self:
        """Compute gradients of the mean cross-entropy over non-padded positions by backpropagation through time."""
        caches = [
            list(self._run(d, symbols, h0))
            for d, h0 in enumerate(self.blank_states(len(labels)))
        ]
        states = [np.stack([step.state for step in cache]) for cache in caches]
        d_logits = self._classify(states, symbols)
        d_logits[labels, :, np.arange(len(labels))] -= symbols.T != PAD_ID
        d_logits /= np.count_nonzero(symbols != PAD_ID)

        direction_grads = []
        for direction, order in enumerate(_DIRECTIONS):
            d_outputs = np.tensordot(
                d_logits[:, order], self.readout[direction], (0, 0)
            )
            d_inputs, d_recurrence = _backpropagate(
                caches[direction], d_outputs, self.recurrence[direction]
            )
            d_embedding = np.zeros_like(self.embedding[direction])
            for gate, unit in np.ndindex(3, d_embedding.shape[-1]):
                d_embedding[gate, :, unit] = np.bincount(
                    symbols[order].flat, d_inputs[:, gate, :, unit].ravel(), PAD_ID + 1
                )
            direction_grads.append(
                (
                    d_embedding,
                    d_recurrence,
                    np.tensordot(d_logits[:, order], states[direction], 2),
                )
            )
        return type(self)(
            *map(np.stack, zip(*direction_grads, strict=True)),
            d_logits.sum((1, 2), keepdims=True)
        )

    def _run(
        self, direction: int, symbols: np.ndarray, state: np.ndarray
    ) -> Iterator[_StepCache]:
        """Yield the activations of each time step in one direction.

        Gates use (1 + tanh) / 2, which equals the sigmoid up to a scale factor absorbed by the weights.
        """
        embedding = self.embedding[direction]
        recurrence = self.recurrence[direction]
        for step_symbols in symbols[_DIRECTIONS[direction]]:
            inputs = embedding.take(step_symbols, axis=1)
            hidden_proj = state @ recurrence
            gates, candidate = inputs[:2], inputs[2]
            gates += hidden_proj[:2]
            np.tanh(gates, out=gates)
            gates += 1
            gates *= 0.5
            candidate += gates[1] * hidden_proj[2]
            np.tanh(candidate, out=candidate)
            prev_state = state
            state = candidate + gates[0] * (state - candidate)
            yield _StepCache(
                prev_state, gates[0], gates[1], hidden_proj[2], candidate, state
            )

    def _classify(
        self, states: Sequence[np.ndarray], symbols: np.ndarray
    ) -> np.ndarray:
        forward, backward = (
            np.tensordot(self.readout[d], states[d], (1, 2)) for d in (0, 1)
        )
        scores = forward
        scores += backward[:, ::-1]
        scores += self.bias
        scores -= scores.max(axis=0)
        np.exp(scores, out=scores)
        scores *= (symbols != PAD_ID) / scores.sum(axis=0)
        return scores


def _backpropagate(
    cache: Sequence[_StepCache], d_outputs: np.ndarray, recurrence: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the gradients of the gate inputs at each position and of the recurrent weights."""
    d_inputs = []
    d_recurrence = np.zeros_like(recurrence)
    d_next = 0.0
    for step, d_output in zip(reversed(cache), d_outputs[::-1], strict=True):
        d_state = d_output + d_next
        d_candidate = d_state * (1 - step.keep) * (1 - step.proposal**2)
        d_update = (
            d_state * (step.before - step.proposal) * 2 * step.keep * (1 - step.keep)
        )
        d_reset = d_candidate * step.recalled * 2 * step.reset * (1 - step.reset)
        d_inputs.append(np.array([d_update, d_reset, d_candidate]))
        d_hidden_proj = np.array([d_update, d_reset, d_candidate * step.reset])
        d_recurrence += step.before.T @ d_hidden_proj
        d_next = d_state * step.keep + (d_hidden_proj @ recurrence.mT).sum(axis=0)
    return np.stack(d_inputs[::-1]), d_recurrence


def _sample_snippets(
    texts: RaggedArray, indices: np.ndarray, length: int, rng: np.random.Generator
) -> np.ndarray:
    starts = texts.offsets[indices]
    ends = texts.offsets[indices + 1]
    positions = (
        rng.integers(starts, np.maximum(ends - length, starts) + 1)
        + np.arange(length)[:, None]
    )
    return np.where(
        positions < ends,
        texts.values.take(positions, mode="clip").astype(np.intp),
        PAD_ID,
    )
