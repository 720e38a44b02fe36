"""T-occurrence search with DivideSkip (Li, Lu and Lu, 2008), over the posting lists of a bounded group of sets.

A match must occur in at least T of the posting lists of the query's shingles. The longest L lists are set aside. The
others are merged with a heap, skipping entries that cannot occur T - L times in them, and only the remaining
candidates are looked up in the long lists by binary search.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np

from riskloom.llm.jaccard.shingles import Similarity

# The paper's coefficient in L = T / (MU * log2(longest list) + 1).
_MU = 0.0085


class SharedShingleSet(NamedTuple):
    """A text's cluster ``label``, its full set ``size``, and the sorted ``shingles`` it shares with other texts."""

    label: int
    size: int
    shingles: np.ndarray
    n_rows: int = 1


class InvertedIndex:
    """Maps each shingle to the sorted positions of the ``members`` that contain it."""

    def __init__(self, members: Sequence[SharedShingleSet], similarity: Similarity):
        self._members = members
        self._similarity = similarity
        self._least_size = min(member.size for member in members)
        shingles, list_ids = np.unique(
            np.concatenate([member.shingles for member in members]), return_inverse=True
        )
        self._shingles = np.append(shingles, ~np.uint64(0))
        # Flatten the posting lists as list_id * len(members) + position, so that one call can search many of them.
        positions = np.repeat(
            np.arange(len(members)), [len(member.shingles) for member in members]
        )
        self._postings = np.append(
            np.sort(list_ids * len(members) + positions), np.iinfo(np.int64).max
        )
        self._places = memoryview(self._postings % len(members))

    def partners(
        self,
        query: SharedShingleSet,
        stop: int,
        next_candidate: Callable[[int], int] = int,
    ) -> Iterator[int]:
        """Yield the positions, below ``stop``, of the members that match the query.

        ``next_candidate`` returns the first position at or after its argument that the caller still needs. By default
        no position is skipped.
        """
        list_ids = self._shingles.searchsorted(query.shingles)
        list_keys = list_ids[self._shingles[list_ids] == query.shingles] * len(
            self._members
        )
        starts = self._postings.searchsorted(list_keys)
        ends = self._postings.searchsorted(list_keys + stop)
        by_length = np.argsort(ends - starts)[np.count_nonzero(ends == starts) :]
        min_size = max(self._least_size, self._similarity.least_overlap(query.size))
        min_overlap = self._similarity.required_overlap(query.size, min_size)
        if len(by_length) < min_overlap:
            return

        max_length = ends[by_length[-1]] - starts[by_length[-1]]
        n_long = min(
            min_overlap - 1, int(min_overlap / (_MU * math.log2(max_length) + 1))
        )
        short_idx, long_idx = np.split(by_length, [len(by_length) - n_long])
        long_list_keys = list_keys[np.sort(long_idx)]
        for position, count in self._merge_skip(
            starts[short_idx], ends[short_idx], min_overlap - n_long, next_candidate
        ):
            n_missing = (
                self._similarity.required_overlap(
                    query.size, self._members[position].size
                )
                - count
            )
            probe_keys = long_list_keys + position
            if n_missing <= n_long and n_missing <= np.count_nonzero(
                self._holds(probe_keys)
            ):
                yield position

    def _holds(self, postings: np.ndarray) -> np.ndarray:
        return self._postings[self._postings.searchsorted(postings)] == postings

    def _merge_skip(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        min_count: int,
        next_candidate: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Yield each candidate position that occurs in at least ``min_count`` of these lists, with its count."""
        positions = self._places
        heap = sorted(
            (positions[cursor], cursor, end)
            for cursor, end in zip(starts.tolist(), ends.tolist(), strict=True)
        )
        while len(heap) >= min_count:
            top = heap[0][0]
            candidate = next_candidate(top)
            target, popped = max(candidate, top + 1), []
            while heap and heap[0][0] < target:
                popped.append(heapq.heappop(heap))
            if len(popped) < min_count:
                popped += [
                    heapq.heappop(heap) for _ in range(min_count - 1 - len(popped))
                ]
                target = heap[0][0]
            elif candidate == top:
                yield top, len(popped)
                target = next_candidate(target)
            for _, cursor, end in popped:
                if (cursor := bisect_left(positions, target, cursor, end)) < end:
                    heapq.heappush(heap, (positions[cursor], cursor, end))


class ClusterMerger:
    """Merges the clusters of matching sets with union-find, skipping members already in the query's cluster."""

    def __init__(self, members: Sequence[SharedShingleSet], similarity: Similarity):
        self._members = members
        self._index = InvertedIndex(members, similarity)
        self._parent: dict[int, int] = {}
        # Skip pointers: all members in [i, _run_end[i]) are known to be in the same cluster.
        self._run_end = list(range(1, len(members) + 1))

    def link_members(self) -> None:
        for position, member in enumerate(self._members[1:], 1):
            self._link(member, position)

    def link_visitor(self, probe: SharedShingleSet) -> None:
        self._link(probe, len(self._members))

    def merges(self) -> list[tuple[int, int]]:
        """Return ``(label, root)`` for each merged label, where ``root`` is the smallest label in its cluster."""
        return [(label, self._root(label)) for label in list(self._parent)]

    def _link(self, query: SharedShingleSet, stop: int) -> None:
        def skip_same_cluster(start: int) -> int:
            position = start
            query_root = self._root(query.label)
            while (
                position < stop
                and self._root(self._members[position].label) == query_root
            ):
                position = self._run_end[start] = self._run_end[position]
            return position

        if skip_same_cluster(0) < stop:
            for position in self._index.partners(query, stop, skip_same_cluster):
                smaller, larger = sorted(
                    (self._root(query.label), self._root(self._members[position].label))
                )
                self._parent[larger] = smaller

    def _root(self, label: int) -> int:
        root = label
        while root in self._parent:
            root = self._parent[root]
        while label != root:
            self._parent[label], label = root, self._parent[label]
        return root
