"""Batched, windowed inference over full texts, with both hidden states propagated across window boundaries.

An RNN is sequential, so a single very long text would limit NumPy to one byte at a time. Texts are therefore split
into segments of a few windows, and all segments are processed together, one window from each per step. A segment
starts from zero states, which is only correct at the ends of a text. Any window whose initial state differs from its
neighbour's final state is recomputed from that state until all boundaries agree. The influence of the initial state
decays, so this usually takes a few sweeps over a few windows. Even if it does not decay, the result matches a single
pass over the full text.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Self

import numpy as np

from riskloom.llm.batches import RaggedArray, positions_within_rows
from riskloom.llm.language.network import PAD_ID, BidirectionalGru

WINDOW_BYTES = 256
WINDOWS_PER_SEGMENT = 16
# States within this tolerance are equal up to float32 rounding error.
BOUNDARY_TOLERANCE = 1e-5
# Later sweeps fix only one boundary per text and direction, which keeps the cost linear in text length.
SWEEPS_OVER_ALL_SEAMS = 16

_VALUES_PER_BATCH = 2**21


@dataclass(frozen=True)
class ByteWindows:
    """Texts split into fixed-size byte windows.

    ``symbols`` has one row per window and ``counts`` is the number of windows per text. An empty text has one window.
    """

    symbols: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Self:
        counts = np.maximum(-(-texts.lengths // WINDOW_BYTES), 1)
        remaining_bytes = (
            np.repeat(texts.lengths, counts)
            - positions_within_rows(counts) * WINDOW_BYTES
        )
        symbols = np.full((len(remaining_bytes), WINDOW_BYTES), PAD_ID, np.int16)
        symbols[np.arange(WINDOW_BYTES) < remaining_bytes[:, None]] = texts.values
        return cls(symbols, counts)

    def probability_sums(self, network: BidirectionalGru) -> np.ndarray:
        """Return the sum of the per-byte probabilities for each text and class."""
        sums = np.zeros((len(self.symbols), len(network.bias)))
        self._read(network, lambda probabilities: probabilities.sum(axis=1).T, sums)
        return RaggedArray.of_lengths(sums, self.counts).sums()

    def labels(self, network: BidirectionalGru) -> np.ndarray:
        """Return the most likely class of every byte, concatenated across texts."""
        labels = np.zeros_like(self.symbols)
        self._read(
            network, lambda probabilities: probabilities.argmax(axis=0).T, labels
        )
        return labels[self.symbols != PAD_ID]

    def _read(
        self,
        network: BidirectionalGru,
        reduce_fn: Callable[[np.ndarray], np.ndarray],
        results: np.ndarray,
    ) -> None:
        """Fill one row of ``results`` per window. Boundary ``i`` lies between windows ``i`` and ``i + 1``."""
        text_ids = np.repeat(np.arange(len(self.counts)), self.counts)
        boundaries = np.flatnonzero(text_ids[:-1] == text_ids[1:])
        segment_positions = positions_within_rows(self.counts) % WINDOWS_PER_SEGMENT
        initial_states = self._carried_backward(network, segment_positions)
        final_states = np.zeros_like(initial_states)
        stale = np.ones(initial_states.shape[:2], bool)

        def process_windows(windows: np.ndarray) -> None:
            for batch in _batches(network, windows):
                probabilities, new_states = network.read(
                    self.symbols[batch].T.copy(), initial_states[:, batch]
                )
                results[batch] = reduce_fn(probabilities)
                final_states[:, batch] = np.where(
                    stale[:, batch, None], new_states, final_states[:, batch]
                )

        process_windows(np.flatnonzero(segment_positions == 0))
        for position in range(1, WINDOWS_PER_SEGMENT):
            next_windows = np.flatnonzero(segment_positions == position)
            initial_states[0, next_windows] = final_states[0, next_windows - 1]
            process_windows(next_windows)

        for sweep in count(1):
            stale[:] = False
            for direction, (src, dst) in enumerate(
                [(boundaries, boundaries + 1), (boundaries[::-1] + 1, boundaries[::-1])]
            ):
                residuals = np.abs(
                    final_states[direction, src] - initial_states[direction, dst]
                ).max(axis=1)
                mismatched = np.flatnonzero(residuals > BOUNDARY_TOLERANCE)
                if sweep > SWEEPS_OVER_ALL_SEAMS:
                    mismatched = mismatched[
                        np.diff(text_ids[dst[mismatched]], prepend=-1) != 0
                    ]
                initial_states[direction, dst[mismatched]] = final_states[
                    direction, src[mismatched]
                ]
                stale[direction, dst[mismatched]] = True
            if not stale.any():
                return
            process_windows(np.flatnonzero(stale.any(axis=0)))

    def _carried_backward(
        self, network: BidirectionalGru, segment_positions: np.ndarray
    ) -> np.ndarray:
        """Return the initial states by direction and window.

        The main pass visits windows in forward order, so the backward states are precomputed here.
        """
        initial_states = network.blank_states(len(self.symbols))
        for position in range(WINDOWS_PER_SEGMENT - 1, 0, -1):
            for batch in _batches(
                network, np.flatnonzero(segment_positions == position)
            ):
                initial_states[1, batch - 1] = network.final_state(
                    1, self.symbols[batch].T.copy(), initial_states[1, batch]
                )
        return initial_states


def _batches(network: BidirectionalGru, windows: np.ndarray) -> Iterator[np.ndarray]:
    batch_size = max(
        1, _VALUES_PER_BATCH // (WINDOW_BYTES * max(network.readout.shape))
    )
    return (
        windows[start : start + batch_size]
        for start in range(0, len(windows), batch_size)
    )
