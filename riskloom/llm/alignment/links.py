"""Vectorized alignment of two tokenizations of the same bytes, over a batch of texts.

The token boundaries of both tokenizations split the bytes into segments. Each segment lies within exactly one token on
each side, and any two overlapping tokens share exactly one segment, so segments map one-to-one to links.
"""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from riskloom.llm.batches import RaggedArray

_ENDS_A, _ENDS_B = 1, 2
_ENDS_GROUP = _ENDS_A | _ENDS_B
# Separator after an id: within one side of a group, between sides A and B, between groups, and at the end of a text.
_SEPARATORS = (",", "|", ";", "")


def written_ids(n_ids: int) -> pa.Array:
    """Build a lookup table of every decimal id followed by each separator, for ``AlignmentLinks.groups``."""
    return pa.array(
        [
            f"{token_id}{separator}"
            for token_id in range(n_ids)
            for separator in _SEPARATORS
        ],
        pa.binary(),
    )


@dataclass(frozen=True)
class AlignmentLinks:
    """Links between the token ids ``a`` and ``b`` for a batch of texts.

    ``ends`` holds one bitmask per link, indicating which of its two tokens end with that link.
    """

    a: RaggedArray
    b: RaggedArray
    ends: RaggedArray

    @classmethod
    def between(
        cls,
        a: RaggedArray,
        b: RaggedArray,
        lengths_a: np.ndarray,
        lengths_b: np.ndarray,
    ) -> Self:
        """Compute the links between ``a`` and ``b``, which must cover the same bytes.

        ``lengths_a`` and ``lengths_b`` hold the token byte lengths, indexed by token id.
        """
        ends_a = np.cumsum(lengths_a.take(a.values))
        ends_b = np.cumsum(lengths_b.take(b.values))
        text_offsets = np.append(0, ends_a)[a.offsets]
        end_flags = np.zeros(text_offsets[-1] + 1, np.uint8)
        end_flags[ends_a] = _ENDS_A
        end_flags[ends_b] |= _ENDS_B
        boundaries = np.flatnonzero(end_flags != 0)
        return cls(
            a,
            b,
            RaggedArray(
                end_flags.take(boundaries),
                boundaries.searchsorted(text_offsets, "right"),
            ),
        )

    @property
    def n_groups(self) -> np.ndarray:
        return self.a.lengths + self.b.lengths - self.ends.lengths

    def pairs(self, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the links for each distinct id pair in each text.

        Returns arrays of pair keys (``a * n_ids + b``), text indices and link counts, sorted by pair key.
        """
        n_texts = len(self.ends)
        pairs = self._linked(self.a, _ENDS_A) * n_ids + self._linked(self.b, _ENDS_B)
        index_bits = n_texts.bit_length()
        keys = np.sort(
            pairs << index_bits | np.repeat(np.arange(n_texts), self.ends.lengths)
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1) != 0)
        distinct_keys = keys.take(starts)
        return (
            distinct_keys >> index_bits,
            distinct_keys & (1 << index_bits) - 1,
            np.diff(starts, append=len(keys)),
        )

    def groups(self, id_strings: pa.Array) -> pa.Array:
        """Format each text's groups as ``a1,a2|b1;a3|b2,b3``, using the lookup table from ``written_ids``."""
        end_flags = self.ends.values
        is_last_a, is_last_b = (
            end_flags[end_flags & side_flag != 0] == _ENDS_GROUP
            for side_flag in (_ENDS_A, _ENDS_B)
        )
        last_a = np.flatnonzero(is_last_a)
        last_b = np.flatnonzero(is_last_b)
        group_sizes = np.stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)], axis=1
        )
        is_a = np.repeat(np.tile([True, False], len(group_sizes)), group_sizes.ravel())
        lookup_indices = np.empty(len(is_a), np.int32)
        lookup_indices[is_a] = (
            self.a.values.astype(np.int32) * len(_SEPARATORS) + is_last_a
        )
        lookup_indices[~is_a] = self.b.values.astype(np.int32) * len(
            _SEPARATORS
        ) + is_last_b * np.int32(2)
        text_offsets = self.a.offsets + self.b.offsets
        lookup_indices[np.unique(text_offsets)[1:] - 1] += 1
        return (
            RaggedArray.of_binary(id_strings.take(lookup_indices))
            .join_rows(text_offsets)
            .to_binary()
        )

    def _linked(self, ids: RaggedArray, side_flag: int) -> np.ndarray:
        """Return the token id on the given side of each link."""
        is_token_end = self.ends.values & side_flag != 0
        return ids.values.take(np.cumsum(is_token_end) - is_token_end).astype(np.int64)
