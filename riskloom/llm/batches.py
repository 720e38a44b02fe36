"""Executor-side helpers: ragged arrays for variable-length rows, and worker state cached across tasks."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from typing import Any, Self, TypeVar

import numpy as np
import pyarrow as pa
from numpy.typing import DTypeLike
from pyspark.sql import SparkSession

Built = TypeVar("Built")

BATCH_BYTES = 4 * 2**20

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length rows stored in a flat array.

    Row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and every value belongs to a row.
    """

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lengths(
        cls, values: np.ndarray, lengths: Sequence[int] | np.ndarray
    ) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_binary(cls, column: pa.Array, dtype: DTypeLike = np.uint8) -> Self:
        """View a binary or string column as rows of ``dtype`` values. Nulls become empty rows."""
        column = column.cast(pa.large_binary())
        column = column.fill_null(b"") if column.null_count else column
        _, offsets_buffer, data_buffer = column.buffers()
        byte_offsets = np.frombuffer(
            offsets_buffer, np.int64, len(column) + 1, 8 * column.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)[
            byte_offsets[0] : byte_offsets[-1]
        ].view(dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[np.ndarray]:
        return (
            self.values[start:end] for start, end in pairwise(self.offsets.tolist())
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_binary(self) -> pa.Array:
        buffers = [
            None,
            pa.py_buffer(self.offsets * self.values.itemsize),
            pa.py_buffer(self.values),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def join_rows(self, row_offsets: np.ndarray) -> Self:
        """Concatenate the rows between each pair of consecutive ``row_offsets`` into a single row."""
        return type(self)(self.values, self.offsets[row_offsets])

    def ending_with(self, value: int | float) -> Self:
        """Append ``value`` to every row."""
        return type(self)(
            np.insert(self.values, self.offsets[1:], value),
            self.offsets + np.arange(len(self) + 1),
        )

    def sums(self) -> np.ndarray:
        """Return the sum of each row as ``float64``."""
        is_non_empty = self.lengths > 0
        totals = np.zeros((len(self), *self.values.shape[1:]))
        totals[is_non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][is_non_empty], dtype=np.float64
        )
        return totals


def lengths_to_offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_rows(lengths: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each element within its row."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def split_lowercase_words(texts: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
    """Split UTF-8 texts on ASCII whitespace and lowercase A-Z. Return the words and each text's offset into them."""
    in_word = ~is_ascii_space(texts.values)
    continues_word = np.zeros(len(in_word) + 1, bool)
    continues_word[1:-1] = in_word[1:] & in_word[:-1]
    continues_word[texts.offsets] = False
    starts = np.flatnonzero(in_word & ~continues_word[:-1])
    ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
    word_bytes = texts.values[in_word]
    word_bytes += (word_bytes - np.uint8(ord("A")) < 26) * np.uint8(ord("a") - ord("A"))
    return RaggedArray.of_lengths(word_bytes, ends - starts), np.searchsorted(
        starts, texts.offsets
    )


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    keys = (keys ^ (keys >> 30)) * 0xBF58476D1CE4E5B9
    keys = (keys ^ (keys >> 27)) * 0x94D049BB133111EB
    return keys ^ (keys >> 31)


def hash_words(words: RaggedArray) -> np.ndarray:
    """Hash non-empty words by mixing each 8-byte block with its distance from the word's end and summing the results."""
    n_blocks = -(-words.lengths // 8)
    block_offsets = 8 * positions_within_rows(n_blocks)
    bytes_left = np.repeat(words.lengths, n_blocks) - block_offsets
    padded = np.pad(words.values, (0, 8))
    windows = np.ndarray(len(words.values), "<u8", padded, strides=(1,))
    blocks = (
        windows[np.repeat(words.offsets[:-1], n_blocks) + block_offsets]
        & _LOW_BYTE_MASKS[np.minimum(bytes_left, 8)]
    )
    block_hashes = mix64(mix64(blocks) + bytes_left.view(np.uint64) * _HASH_MULTIPLIER)
    return np.diff(
        np.cumsum(block_hashes)[np.cumsum(n_blocks) - 1], prepend=np.uint64(0)
    )


def slice_by_bytes(column: pa.Array) -> Iterator[slice]:
    """Split a binary column into row slices of at most ``BATCH_BYTES`` each, not counting each slice's last row."""
    batch_ids = RaggedArray.of_binary(column).offsets[:-1] // BATCH_BYTES
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*starts, len(column)]))


def limit_batch_size(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split record batches so that each is small enough for per-byte processing of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch[column])
    )


def broadcast_lazy(
    spark: SparkSession, build: Callable[..., Built], *data: Any
) -> Callable[[], Built]:
    """Broadcast ``data`` and return a function that tasks call to get ``build(*data)``.

    ``data`` must be plain values of bounded size. Each Python worker builds the object on first use and caches it for
    later tasks.
    """
    data_bc = spark.sparkContext.broadcast({"data": data})

    def get_or_build() -> Built:
        cache = data_bc.value
        if "built" not in cache:
            cache["built"] = build(*cache["data"])
        return cache["built"]

    return get_or_build
