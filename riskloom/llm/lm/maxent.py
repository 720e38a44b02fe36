"""A log-linear next-symbol model with hashed features and a class-factored softmax (Goodman, 2001).

P(symbol | history) is the product of one softmax per node on the symbol's path through a ``ClassTree``. A feature
consists of the preceding symbols at a fixed set of lags. Each (feature, node) pair is hashed to one row of weights,
so a token accesses only a few short rows of the table.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.llm.batches import RaggedArray, positions_within_rows, mix64
from riskloom.llm.lm.classes import BRANCHING_FACTOR, ClassTree

_BOS_SYMBOL = np.uint64(2**63)
_TOKENS_PER_BATCH = 2048
_ROWS_IN_CACHE = 1024
_ROW_DTYPE = np.dtype((np.void, 4 * BRANCHING_FACTOR))


@dataclass(frozen=True)
class Settings:
    """Model and training hyperparameters.

    ``features`` lists the lags of each feature. The defaults are a bigram, a trigram and a one-word skip-gram.

    Training makes a single pass over the texts, which are hash-partitioned into shards of up to roughly
    ``tokens_per_share`` tokens. Each task runs AdaGrad on one shard, and the updates are averaged before the next round
    of shards. The step size is bounded by ``learning_rate``, which must be less than 2.
    """

    features: Sequence[Sequence[int]] = ((1,), (1, 2), (2,))
    table_bits: int = 19
    learning_rate: float = 0.5
    min_syncs: int = 2
    tokens_per_share: int = 2**23

    def schedule(self, n_tokens: int) -> tuple[int, int]:
        """Return the number of sync rounds and of tasks per round. Both scale with the square root of the corpus size."""
        n_shards = max(math.ceil(n_tokens / self.tokens_per_share), 1)
        n_syncs = max(math.ceil(math.sqrt(n_shards)), self.min_syncs)
        return n_syncs, math.ceil(n_shards / n_syncs)


class MaxEntModel:
    """A maximum-entropy model that uses the ``tree`` priors as biases, so zero ``weights`` give a unigram model.

    Weights are stored exponentiated, which reduces each softmax to an elementwise product of rows and one sum.
    """

    def __init__(self, weights: np.ndarray, tree: ClassTree, settings: Settings):
        self._tree, self._settings = tree, settings
        self._gains = np.exp(
            weights, dtype=np.float32, out=_empty_aligned(weights.shape)
        )

    @property
    def weights(self) -> np.ndarray:
        return np.log(self._gains)

    def log_probabilities(self, texts: RaggedArray) -> np.ndarray:
        """Return the natural log probability of each symbol in ``texts``."""
        log_probs = []
        for token_indices, rows, prior_rows, targets in self._batches(
            self._examples(texts)
        ):
            scores, normalizers = self._odds(rows, prior_rows)
            log_probs.append(
                np.bincount(token_indices, np.log(scores.take(targets) / normalizers))
            )
        return np.concatenate(log_probs)

    def learn(self, texts: RaggedArray, grad_sq_sums: np.ndarray) -> None:
        """Run AdaGrad over the shuffled tokens, accumulating each row's squared gradients in ``grad_sq_sums``."""
        shuffled = self._examples(texts).take(
            np.random.default_rng(0).permutation(len(texts.values)), axis=0
        )
        for _, rows, prior_rows, targets in self._batches(shuffled):
            errors, normalizers = self._odds(rows, prior_rows)
            errors *= np.reciprocal(normalizers)[:, None]
            errors.ravel()[targets] -= 1
            for unique_rows, gradients, grad_indices in _gradients_by_row(
                rows, errors, len(self._gains)
            ):
                sq_norms = np.einsum("ij,ij->i", gradients, gradients).take(
                    grad_indices
                )
                updated_sums = grad_sq_sums[unique_rows] = (
                    grad_sq_sums.take(unique_rows) + sq_norms
                )
                half_rates = (
                    self._settings.learning_rate / 2 / np.sqrt(1 + updated_sums)
                )
                for start in range(0, len(unique_rows), _ROWS_IN_CACHE):
                    chunk = slice(start, start + _ROWS_IN_CACHE)
                    half_steps = _take_rows(gradients, grad_indices[chunk])
                    half_steps *= half_rates[chunk, None]
                    self._descend(unique_rows[chunk], half_steps)

    def _descend(self, rows: np.ndarray, half_steps: np.ndarray) -> None:
        """Apply a gradient step to the exponentiated weights.

        Approximates exp(-2x) as (1 - x) / (1 + x), which is much cheaper and accurate for AdaGrad's small steps.
        """
        exp_weights = _take_rows(self._gains, rows)
        exp_weights *= 1 - half_steps
        half_steps += 1
        exp_weights /= half_steps
        self._gains.view(_ROW_DTYPE).put(rows, exp_weights.view(_ROW_DTYPE))

    def _examples(self, texts: RaggedArray) -> np.ndarray:
        """Return one row per token: its feature hashes, then its symbol. Features never cross text boundaries."""
        symbols = texts.values.astype(np.uint64)
        positions = positions_within_rows(texts.lengths)
        columns = []
        for feature_id, lags in enumerate(self._settings.features, 1):
            hashes = np.repeat(mix64(np.array([feature_id], np.uint64)), len(positions))
            for lag in lags:
                hashes = mix64(
                    hashes
                    + np.where(positions < lag, _BOS_SYMBOL, np.roll(symbols, lag))
                )
            columns.append(hashes)
        return np.stack([*columns, symbols], axis=1)

    def _batches(self, examples: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield mini-batches with one ``BRANCHING_FACTOR``-way decision per node on each token's path.

        Each decision has a token index, the weight rows of its features, its row of priors, and its target as an index
        into the flattened scores.
        """
        for start in range(0, len(examples), _TOKENS_PER_BATCH):
            batch = np.ascontiguousarray(examples[start : start + _TOKENS_PER_BATCH].T)
            token_indices, nodes, prior_rows, branches = self._tree.choices(
                batch[-1].view(np.int64)
            )
            rows = batch[:-1].take(token_indices, axis=1) * (
                mix64(nodes.view(np.uint64)) | 1
            )
            rows >>= 64 - self._settings.table_bits
            yield token_indices, rows.view(np.int64), prior_rows, branches + np.arange(
                0, len(token_indices) * BRANCHING_FACTOR, BRANCHING_FACTOR
            )

    def _odds(
        self, rows: np.ndarray, prior_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        scores = _take_rows(self._tree.priors, prior_rows)
        for start in range(0, len(scores), _ROWS_IN_CACHE):
            for feature_rows in rows[:, start : start + _ROWS_IN_CACHE]:
                scores[start : start + _ROWS_IN_CACHE] *= _take_rows(
                    self._gains, feature_rows
                )
        return scores, scores @ np.ones(BRANCHING_FACTOR, np.float32)


def _gradients_by_row(
    rows: np.ndarray, errors: np.ndarray, n_rows: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (distinct rows, gradient matrix, indices into the matrix) for rows that occur once, then for repeated rows.

    A row's gradient is the sum of the errors of the decisions (axis 1 of ``rows``) that use it. Most rows occur once
    and index directly into ``errors``. Repeated rows are sorted by descending count, so each further occurrence is added
    to a prefix of the sums, which is several times faster than ``reduceat``. The few very frequent rows are finished
    individually.
    """
    index_bits = (len(errors) - 1).bit_length()
    packed = np.sort(
        (rows << index_bits | np.arange(len(errors))).astype(
            np.min_scalar_type((n_rows << index_bits) - 1)
        ),
        axis=None,
    )
    sorted_rows = (packed >> index_bits).astype(np.intp)
    error_indices = (packed & (1 << index_bits) - 1).astype(np.intp)
    is_boundary = np.concatenate([[True], sorted_rows[1:] != sorted_rows[:-1], [True]])
    singletons = np.flatnonzero(is_boundary[:-1] & is_boundary[1:])
    yield sorted_rows.take(singletons), errors, error_indices.take(singletons)

    first_indices, last_indices = (
        np.flatnonzero(is_boundary[:-1] != is_boundary[1:]).reshape(-1, 2).T
    )
    neg_counts = (first_indices - last_indices - 1).astype(np.int16)
    order = neg_counts.argsort(kind="stable")
    starts = first_indices.take(order)
    neg_counts = neg_counts.take(order)
    sums = _take_rows(errors, error_indices.take(starts))
    offset = 1
    while (n_active := neg_counts.searchsorted(np.int16(-offset))) > offset // 2:
        sums[:n_active] += _take_rows(
            errors, error_indices[offset:].take(starts[:n_active])
        )
        offset += 1
    for row, start in enumerate(starts[:n_active]):
        sums[row] += _take_rows(
            errors, error_indices[start + offset : start - neg_counts[row]]
        ).sum(axis=0)
    yield sorted_rows.take(starts), sums, np.arange(len(starts))


def _take_rows(matrix: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return matrix.take(indices, axis=0, mode="clip")


def _empty_aligned(shape: tuple[int, int]) -> np.ndarray:
    """Allocate an uninitialized matrix aligned to its row size, so each row spans as few cache lines as possible."""
    buffer = np.empty((shape[0] + 1) * BRANCHING_FACTOR, np.float32)
    return buffer[-buffer.ctypes.data % _ROW_DTYPE.itemsize // buffer.itemsize :][
        : shape[0] * BRANCHING_FACTOR
    ].reshape(shape)
