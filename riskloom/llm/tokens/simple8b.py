"""Simple-8b (Anh and Moffat, 2010): each 64-bit word has a 4-bit selector and 60 bits of equal-width integers.

A single large outlier would increase the bit width of its whole word, so ids >= ``ESCAPE_CODE`` are replaced by that
code and the remainder is stored in a second stream. Words never span blocks of ``IDS_PER_BLOCK`` ids. The block
offsets of both streams allow random access: any range of blocks can be decoded at once without reading the others.
"""

from typing import NamedTuple, Self

import numpy as np

from riskloom.llm.batches import RaggedArray, lengths_to_offsets
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE

# Number of values per word and bits per value, indexed by selector.
SELECTOR_COUNTS = (240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1)
SELECTOR_BIT_WIDTHS = (0, 0, 1, 2, 3, 4, 5, 6, 7, 8, 10, 12, 15, 20, 30, 60)

IDS_PER_BLOCK = 1024
ESCAPE_CODE = 2**15 - 1
WORD_DTYPE = np.dtype("<u8")

_PAYLOAD_BITS = 60


class EncodedIds(NamedTuple):
    """Packed words of the main and escape streams, grouped by block."""

    main: RaggedArray
    escapes: RaggedArray

    @classmethod
    def encode(cls, ids: np.ndarray) -> Self:
        block_offsets = np.append(np.arange(0, len(ids), IDS_PER_BLOCK), len(ids))
        escape_indices = np.flatnonzero(ids >= ESCAPE_CODE)
        remainders = RaggedArray(
            ids[escape_indices] - ESCAPE_CODE,
            np.searchsorted(escape_indices, block_offsets),
        )
        return cls(
            _pack(
                RaggedArray(
                    np.minimum(ids, ESCAPE_CODE).astype(np.uint16), block_offsets
                )
            ),
            _pack(remainders),
        )

    def decode(self, start: int, end: int) -> np.ndarray:
        """Decode the ids in the index range ``[start, end)``."""
        start_block = start // IDS_PER_BLOCK
        end_block = -(-end // IDS_PER_BLOCK)
        ids, remainders = (
            _unpack(
                stream.values[stream.offsets[start_block] : stream.offsets[end_block]]
            )
            for stream in self
        )
        ids[ids == ESCAPE_CODE] += remainders
        return ids[
            start - start_block * IDS_PER_BLOCK : end - start_block * IDS_PER_BLOCK
        ]


def _pack(blocks: RaggedArray) -> RaggedArray:
    """Greedily pack values into words. Packing is sequential within a block, so it is vectorized across blocks."""
    best_selectors = _find_densest_selectors(blocks)
    counts = np.array(SELECTOR_COUNTS)
    is_word_start = np.zeros(len(blocks.values), bool)
    positions = blocks.offsets[:-1]
    ends = blocks.offsets[1:]
    while (unfinished := positions < ends).any():
        positions = positions[unfinished]
        ends = ends[unfinished]
        is_word_start[positions] = True
        positions = positions + counts[best_selectors[positions]]

    word_starts = np.flatnonzero(is_word_start)
    selectors = best_selectors[word_starts]
    words = np.empty(len(word_starts), WORD_DTYPE)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        mask = selectors == selector
        width = SELECTOR_BIT_WIDTHS[selector]
        starts = word_starts[mask]
        packed = np.full(len(starts), selector << _PAYLOAD_BITS, WORD_DTYPE)
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            packed |= blocks.values[slot:].take(starts).astype(WORD_DTYPE) << (
                slot * width
            )
        words[mask] = packed
    return RaggedArray(words, np.searchsorted(word_starts, blocks.offsets))


def _find_densest_selectors(blocks: RaggedArray) -> np.ndarray:
    """Return the densest selector for a word starting at each index. If a count fits, so do all smaller counts."""
    remaining_in_block = np.repeat(blocks.offsets[1:], blocks.lengths) - np.arange(
        len(blocks.values)
    )
    remaining_in_block = np.minimum(remaining_in_block, SELECTOR_COUNTS[0]).astype(
        np.uint8
    )
    selectors = np.full(len(blocks.values), len(SELECTOR_COUNTS) - 1, np.uint8)
    window_max = blocks.values
    for selector in reversed(range(len(SELECTOR_COUNTS) - 1)):
        shift = SELECTOR_COUNTS[selector] - SELECTOR_COUNTS[selector + 1]
        window_max = np.maximum(window_max[:-shift], window_max[shift:])
        fits = (window_max < 1 << SELECTOR_BIT_WIDTHS[selector]) & (
            remaining_in_block[: len(window_max)] >= SELECTOR_COUNTS[selector]
        )
        selectors[: len(fits)] -= fits
    return selectors


def _unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> _PAYLOAD_BITS).astype(np.uint8)
    offsets = lengths_to_offsets(np.array(SELECTOR_COUNTS)[selectors])
    values = np.zeros(offsets[-1], TOKEN_ID_DTYPE)
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        mask = selectors == selector
        width = SELECTOR_BIT_WIDTHS[selector]
        packed, starts = words[mask], offsets[:-1][mask]
        for slot in range(SELECTOR_COUNTS[selector] if width else 0):
            values[slot:][starts] = packed >> (slot * width) & (1 << width) - 1
    return values
