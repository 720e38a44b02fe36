"""Jaccard similarity settings, and shingling of texts into sorted sets of 64-bit hashes."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import (
    RaggedArray,
    split_lowercase_words,
    lengths_to_offsets,
    mix64,
    hash_words,
)


@dataclass(frozen=True)
class Similarity:
    """Jaccard threshold: two texts match if the intersection of their sets is at least ``percent`` of the union.

    A text's set holds its distinct n-grams of ``shingle_words`` words, after ASCII lowercasing. A shorter text yields
    a single shingle of all its words, and a text without words yields the empty set.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need at least one word, and the similarity must be from 1 to 100 percent."
            )

    def required_overlap(self, size: int, other_size: int) -> int:
        """Return the number of shingles that two sets of these sizes must share to match."""
        return -(-self.percent * (size + other_size) // (100 + self.percent))

    def least_overlap(self, size: int) -> int:
        """Return the minimum overlap with any matching set, which is also the minimum size of such a set."""
        return -(-self.percent * size // 100)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> RaggedArray:
    """Return the sorted, distinct shingle hashes of each text. Requires at least one text."""
    words, text_offsets = split_lowercase_words(RaggedArray.of_binary(texts))
    hashes = RaggedArray(hash_words(words), text_offsets)
    # Zero padding completes the single shingle of a short text and keeps shingles from crossing text boundaries.
    padded = np.insert(hashes.values, np.repeat(text_offsets[1:], shingle_words), 0)
    shingles = padded.copy()
    for shift in range(1, shingle_words):
        shingles[:-shift] = mix64(shingles[:-shift]) + padded[shift:]
    shingles = mix64(shingles)

    starts = text_offsets[:-1] + shingle_words * np.arange(len(hashes))
    ends = starts + np.maximum(hashes.lengths - shingle_words + 1, hashes.lengths > 0)
    sorted_shingles = [
        np.sort(shingles[start:end])
        for start, end in zip(starts.tolist(), ends.tolist(), strict=True)
    ]
    values = np.concatenate(sorted_shingles)
    offsets = lengths_to_offsets(ends - starts)
    is_first = np.ones(len(values) + 1, bool)
    is_first[1:-1] = values[1:] != values[:-1]
    is_first[offsets] = True
    return RaggedArray(
        values[is_first[:-1]], lengths_to_offsets(is_first[:-1])[offsets]
    )
