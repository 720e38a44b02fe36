"""The merge step of byte-pair encoding: repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties."""

import heapq
from collections.abc import Sequence

import numpy as np

from riskloom.llm.batches import RaggedArray, lengths_to_offsets

# Scanning for the minimum takes quadratic time, so longer words use a heap. Both paths produce the same ids.
SHORT_WORD_BYTES = 96

_NO_RANK = np.iinfo(np.int32).max
_MERGED_MARKER = -1


class MergeTable:
    """BPE merge rules. ``merges`` holds ``(left_id, right_id, merged_id)`` tuples in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]):
        self._rank_of_pair = {
            left << 32 | right: rank for rank, (left, right, _) in enumerate(merges)
        }
        self._union = np.array([merged_id for _, _, merged_id in merges], np.int64)
        pairs = sorted(self._rank_of_pair)
        self._pairs = np.array([*pairs, np.iinfo(np.int64).max])
        self._pair_ranks = np.array(
            [*map(self._rank_of_pair.get, pairs), _NO_RANK], np.int32
        )

    def apply(self, words: RaggedArray) -> RaggedArray:
        """Apply the merge rules to words given as sequences of single-byte token ids."""
        tokens = RaggedArray(words.values.astype(np.int64), words.offsets)
        self._merge_short(tokens)
        for word_index in np.flatnonzero(tokens.lengths > SHORT_WORD_BYTES):
            self._merge_long(
                tokens.values[
                    tokens.offsets[word_index] : tokens.offsets[word_index + 1]
                ]
            )
        keep_mask = tokens.values != _MERGED_MARKER
        return RaggedArray(
            tokens.values[keep_mask].astype(words.values.dtype),
            lengths_to_offsets(keep_mask)[tokens.offsets],
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        indices = np.searchsorted(self._pairs, pairs)
        return np.where(
            self._pairs[indices] == pairs, self._pair_ranks[indices], _NO_RANK
        )

    def _merge_short(self, words: RaggedArray) -> None:
        """Merge short words in place, vectorized over all words with the same token count.

        Each word has a row of token ``positions`` and a row of ``ranks`` for its adjacent pairs. A merge step leaves
        the words one token shorter, so they are then batched with the words that start at that length.
        """
        ids, lengths = words.values, words.lengths
        initial_ranks = self._ranks(ids[:-1], ids[1:])
        max_width = lengths.max(initial=1, where=lengths <= SHORT_WORD_BYTES)
        positions, ranks = np.empty((0, max_width), np.int64), np.empty(
            (0, max_width - 1), np.int32
        )
        for width in range(max_width, 1, -1):
            new_positions = words.offsets[:-1][lengths == width, None] + np.arange(
                width
            )
            positions, ranks = np.vstack([positions, new_positions]), np.vstack(
                [ranks, initial_ranks[new_positions[:, :-1]]]
            )
            min_col = ranks.argmin(axis=1)
            min_rank = ranks[np.arange(len(ranks)), min_col]
            positions, ranks, min_col, min_rank = (
                arr[min_rank != _NO_RANK]
                for arr in (positions, ranks, min_col, min_rank)
            )

            rows = np.arange(len(ranks))
            ids[positions[rows, min_col]], ids[positions[rows, min_col + 1]] = (
                self._union[min_rank],
                _MERGED_MARKER,
            )
            positions, ranks = _delete_per_row(positions, min_col + 1), _delete_per_row(
                ranks, min_col
            )
            for neighbour in (min_col - 1, min_col):
                in_bounds = (neighbour >= 0) & (neighbour < width - 2)
                row, col = rows[in_bounds], neighbour[in_bounds]
                ranks[row, col] = self._ranks(
                    ids[positions[row, col]], ids[positions[row, col + 1]]
                )

    def _merge_long(self, word: np.ndarray) -> None:
        ids = [*word.tolist(), _MERGED_MARKER]
        prev_pos = list(range(-1, len(word)))
        next_pos = list(range(1, len(word) + 2))

        def get_rank(pos: int) -> int:
            return (
                self._rank_of_pair.get(ids[pos] << 32 | ids[next_pos[pos]], _NO_RANK)
                if pos >= 0
                else _NO_RANK
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(word)))
        while heap[0][0] != _NO_RANK:
            rank, pos = heapq.heappop(heap)
            if get_rank(pos) == rank:
                ids[pos], ids[next_pos[pos]] = int(self._union[rank]), _MERGED_MARKER
                next_pos[pos] = next_pos[next_pos[pos]]
                prev_pos[next_pos[pos]] = pos
                for neighbour in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(neighbour), neighbour))
        word[:] = ids[:-1]


def _delete_per_row(matrix: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Return ``matrix`` with the element at ``columns[i]`` removed from each row ``i``."""
    n_rows, width = matrix.shape
    return matrix[np.arange(width) != columns[:, None]].reshape(n_rows, width - 1)
