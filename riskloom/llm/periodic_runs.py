"""Detect and collapse periodic runs of words (tandem repeats), which are typical of degenerate generations and spam.

A run with period q equals itself shifted by q words, so it is a segment of the self-alignment diagonal with lag q.
Diagonals are found by seed-and-extend:

1. For each band of periods, index the k-grams, where k is the minimum self-overlap of any run in the band.
2. Two occurrences of a k-gram in one document form a seed on the diagonal whose lag is their distance.
3. Extend each seed in both directions, unless an earlier extension with the same lag already covers it.

A band ends at period k. Within a run of minimal period q <= k, a k-gram recurs after exactly q words and no sooner,
so only *consecutive* occurrences need to be paired. This misses no run, never reports a multiple of a run's period,
and keeps the seed count linear even for one word repeated a million times. Detection requires no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.batches import (
    RaggedArray,
    limit_batch_size,
    is_ascii_space,
    split_lowercase_words,
    lengths_to_offsets,
    mix64,
)
from riskloom.llm.corpus import select_texts
from riskloom.operators.columns import with_columns
from riskloom.runtime import spread

_RUN_FIELDS = ("start", "length", "period")
_RESULT_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, text binary"
_INITIAL_STRIDE = 32


@dataclass(frozen=True)
class RepetitionThresholds:
    """A run must span at least ``min_words`` words and at least ``min_repeats`` full periods."""

    min_words: int = 6
    min_repeats: int = 4

    def __post_init__(self) -> None:
        if self.min_repeats < 2:
            raise ValueError(
                f"A run needs at least two periods, not {self.min_repeats}."
            )

    def least_length(self, period: int) -> int:
        return max(self.min_words, self.min_repeats * period)

    def bands(self) -> Iterator[tuple[int, int]]:
        """Yield each band's minimum period and minimum self-overlap k, indefinitely. The next band starts at k + 1."""
        min_period = 1
        while True:
            overlap = min(
                self.least_length(period) - period
                for period in range(min_period, max(min_period, self.min_words) + 1)
            )
            yield min_period, overlap
            min_period = overlap + 1


def find_runs(
    docs: DataFrame, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, all ``runs`` and the ``text`` with its runs collapsed, for each row.

    Words are split on ASCII whitespace and compared exactly. Each run is a maximal periodic span, described by its
    ``start`` and ``length`` in words and its minimal ``period``. Runs may overlap or nest, and are ordered by start,
    then period. Collapsing drops every word that falls after the first period of any run and joins the rest with
    single spaces. Null, empty and blank texts have no runs and collapse to an empty string. IDs are passed through,
    duplicate rows are preserved, other columns are ignored, and empty input produces empty output.
    """

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            words, doc_offsets = _words(RaggedArray.of_binary(batch["text"]))
            detected_runs = _iter_runs(
                words.dictionary_encode().indices.to_numpy(), doc_offsets, thresholds
            )
            starts, periods, ends = (
                np.array(sorted(detected_runs), np.int64).reshape(-1, 3).T
            )
            doc_starts = doc_offsets[doc_offsets.searchsorted(starts, "right") - 1]
            runs = pa.StructArray.from_arrays(
                [starts - doc_starts, ends - starts, periods.copy()], _RUN_FIELDS
            )
            keep_mask = ~_coverage_mask(starts + periods, ends, len(words))
            collapsed_words = pa.ListArray.from_arrays(
                lengths_to_offsets(keep_mask)[doc_offsets], words.filter(keep_mask)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": np.diff(doc_offsets),
                    "runs": pa.ListArray.from_arrays(
                        starts.searchsorted(doc_offsets), runs
                    ),
                    "text": pc.binary_join(collapsed_words, b" "),
                }
            )

    return with_columns(
        spread(select_texts(docs)).mapInArrow(scan_batches, _RESULT_SCHEMA),
        {"text": "string(text)"},
    )


def _words(texts: RaggedArray) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened words of all texts, preserving case, and each text's offset into them."""
    lowercase_words, doc_offsets = split_lowercase_words(texts)
    return (
        RaggedArray(
            texts.values[~is_ascii_space(texts.values)], lowercase_words.offsets
        ).to_binary(),
        doc_offsets,
    )


def _iter_runs(
    word_ids: np.ndarray, doc_offsets: np.ndarray, thresholds: RepetitionThresholds
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, period and end of every run in ``word_ids``, which ``doc_offsets`` splits into documents."""
    end_by_lag: dict[int, int] = {}
    for pos, lag, doc_start, doc_end in _iter_seeds(word_ids, doc_offsets, thresholds):
        if pos < end_by_lag.get(lag, 0):
            continue
        start = pos - _common_prefix_length(
            word_ids[doc_start:pos][::-1], word_ids[doc_start + lag : pos + lag][::-1]
        )
        end_by_lag[lag] = pos + _common_prefix_length(
            word_ids[pos : doc_end - lag], word_ids[pos + lag : doc_end]
        )
        if end_by_lag[lag] + lag - start >= thresholds.least_length(lag):
            yield start, lag, end_by_lag[lag] + lag


def _iter_seeds(
    word_ids: np.ndarray, doc_offsets: np.ndarray, thresholds: RepetitionThresholds
) -> Iterator[list[int]]:
    """Yield each seed's position, lag to the next occurrence and document bounds, ordered by band, then position."""
    doc_indices = np.repeat(np.arange(len(doc_offsets) - 1), np.diff(doc_offsets))
    gram_hashes = mix64(
        doc_indices.astype(np.uint64) << np.uint64(32) | word_ids.astype(np.uint64)
    )
    gram_size = 1
    positions = np.arange(len(word_ids))
    for min_period, overlap in thresholds.bands():
        positions = positions[
            positions + overlap <= doc_offsets[doc_indices[positions] + 1]
        ]
        if not len(positions):
            return
        keys = np.zeros(len(positions), np.uint64)
        for shift in (*range(0, overlap - gram_size, gram_size), overlap - gram_size):
            keys = mix64(keys + gram_hashes[positions + shift] + np.uint64(1))
        gram_hashes[positions], gram_size = keys, overlap
        earlier, later = _pair_consecutive_occurrences(keys, positions)
        in_band = (later - earlier >= min_period) & (later - earlier <= overlap)
        seeds = earlier[in_band]
        lags = (later - earlier)[in_band]
        order = seeds.argsort()
        yield from np.stack(
            [
                seeds,
                lags,
                doc_offsets[doc_indices[seeds]],
                doc_offsets[doc_indices[seeds] + 1],
            ],
            axis=1,
        )[order].tolist()
        # A longer k-gram can only recur where its prefix does. Pruned positions keep a hash that matches nothing.
        positions = np.union1d(earlier, later)


def _pair_consecutive_occurrences(
    keys: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each position with the next one that has the same key. ``positions`` must be ascending."""
    key_ids = pa.array(keys).dictionary_encode().indices.to_numpy()
    duplicate_indices = np.flatnonzero(np.bincount(key_ids)[key_ids] > 1)
    order = duplicate_indices[key_ids[duplicate_indices].argsort(kind="stable")]
    same_key = key_ids[order[:-1]] == key_ids[order[1:]]
    return positions[order[:-1][same_key]], positions[order[1:][same_key]]


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    """Return the common prefix length of two equal-length arrays. Doubling strides keep the cost proportional to it."""
    offset, stride = 0, _INITIAL_STRIDE
    while offset < len(left):
        mismatches = left[offset : offset + stride] != right[offset : offset + stride]
        if mismatches.any():
            return offset + int(mismatches.argmax())
        offset, stride = offset + stride, 2 * stride
    return len(left)


def _coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    return (
        np.cumsum(
            np.bincount(starts, minlength=length + 1)
            - np.bincount(ends, minlength=length + 1)
        )[:-1]
        > 0
    )
