"""Range-partition rows into contiguous shards, minimizing the largest shard without splitting any group.

Groups are ordered by a 64-bit key. A binary search finds the smallest capacity at which greedily filling shards in
key order needs at most ``n_shards``; the split points of that assignment are the result.

There may be billions of groups, so the search runs on *key ranges* and their total sizes instead. It may split
anywhere inside a multi-group range, which can only underestimate the capacity. Ranges that it does split are refined
by another aggregation and the search is repeated. Once every split point falls between groups, the capacity is both a
lower bound and feasible, hence optimal. Each aggregation returns at most ``3 * FAN_OUT`` rows per shard, regardless
of table size.
"""

from bisect import bisect_left, bisect_right
from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from riskloom.functions.sql import Sql, range_lookup
from riskloom.llm.corpus import select_texts
from riskloom.operators.ranking import with_row_index
from riskloom.runtime import stage

FAN_OUT = 256
RECORD_HEADER_BYTES = 8
TEXT_HASH_KEY = "xxhash64(text)"


class KeyRange(NamedTuple):
    """Total size and row count for the keys from ``low`` to ``high``, inclusive."""

    low: int
    high: int
    size: int
    n_rows: int

    @property
    def is_one_group(self) -> bool:
        return self.low == self.high


def shard_documents(
    docs: DataFrame, n_shards: int, group_key: Sql = TEXT_HASH_KEY
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` in that shard (both 0-based).

    A row's size is the UTF-8 byte length of its text (0 for null) plus ``RECORD_HEADER_BYTES``. ``group_key`` is an
    integer expression over ``doc_id`` and ``text``, with null treated as 0. Shards are key ranges, so rows with the
    same key are colocated. The default groups identical texts; ``"doc_id"`` shards by id range. Slots are ordered by
    key, then id (nulls first), and duplicate rows get consecutive slots. A group larger than the average shard size
    gets its own shard. Shards are empty only if there are fewer groups than shards. Text is never shuffled.
    """
    rows = stage(
        _select_with_key_and_size(docs, group_key).selectExpr(
            "key", "doc_id", "size", "crc32(text) AS text_crc32"
        )
    )
    shards = plan_shards(rows, n_shards)
    row_offsets = [
        f"{n}L" for n in accumulate((shard.n_rows for shard in shards[:-1]), initial=0)
    ]
    return with_row_index(rows, rows.columns, "position").selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        f"{_key_range_index(shards)} AS shard",
        f"position - {_lookup_by_key_range(shards, row_offsets)} AS slot",
    )


def write_shards(
    docs: DataFrame, path: str, n_shards: int, group_key: Sql = TEXT_HASH_KEY
) -> None:
    """Write ``doc_id`` and ``text`` to a new ``path``, partitioned by ``shard``. Many tasks may write to one shard."""
    rows = _select_with_key_and_size(docs, group_key)
    shards = plan_shards(stage(rows.select("key", "size")), n_shards)
    sharded = rows.withColumn("shard", expr(_key_range_index(shards))).orderBy(
        "shard", "key", "doc_id"
    )
    sharded.select("doc_id", "text", "shard").write.partitionBy("shard").parquet(path)


def plan_shards(rows: DataFrame, n_shards: int) -> list[KeyRange]:
    """Return the non-empty shards in key order. ``rows`` must have a ``key`` and a positive ``size``."""
    if n_shards < 1:
        raise ValueError("There must be at least one shard.")
    key_ranges = _split_ranges(rows, [KeyRange(-(2**63), 2**63 - 1, 0, 0)])
    while key_ranges:
        cumulative = _CumulativeRanges(key_ranges)
        split_points = cumulative.fill(cumulative.smallest_capacity(n_shards), n_shards)
        candidates = (
            cumulative.cut_through(split_points)
            if len(key_ranges) >= n_shards
            else key_ranges
        )
        coarse_ranges = [
            key_range for key_range in candidates if not key_range.is_one_group
        ]
        if not coarse_ranges:
            return cumulative.shards(split_points, n_shards)
        key_ranges = sorted(
            {*key_ranges} - {*coarse_ranges} | {*_split_ranges(rows, coarse_ranges)}
        )
    return []


class _CumulativeRanges:
    """Sorted key ranges with prefix sums of their sizes. A split point is an offset into the cumulative size."""

    def __init__(self, key_ranges: Sequence[KeyRange]):
        self.stretches = key_ranges
        self.bounds = list(
            accumulate((key_range.size for key_range in key_ranges), initial=0)
        )
        self.total = self.bounds[-1]

    def fill(self, capacity: int, n_shards: int) -> list[int]:
        """Greedily fill shards up to ``capacity``, with at least one group each, and return their end offsets."""
        split_points, start = [], 0
        while start < self.total and len(split_points) < n_shards:
            end = min(start + capacity, self.total)
            index = bisect_right(self.bounds, end) - 1
            if self.bounds[index] < end and self.stretches[index].is_one_group:
                end = (
                    self.bounds[index]
                    if self.bounds[index] > start
                    else self.bounds[index + 1]
                )
            split_points.append(start := end)
        return split_points

    def smallest_capacity(self, n_shards: int) -> int:
        capacities = range(self.total + 1)
        return bisect_left(
            capacities,
            True,
            lo=1,
            key=lambda size: self.fill(size, n_shards)[-1] == self.total,
        )

    def cut_through(self, split_points: Sequence[int]) -> list[KeyRange]:
        """Return the ranges that contain a split point, plus their neighbours, as the next search may move it there."""
        indices = (
            index - 1
            for point in split_points
            if self.bounds[index := bisect_left(self.bounds, point)] != point
        )
        return sorted(
            {
                key_range
                for index in indices
                for key_range in self.stretches[max(index - 1, 0) : index + 2]
            }
        )

    def shards(self, split_points: Sequence[int], n_shards: int) -> list[KeyRange]:
        """Build shards from split points that all fall on range boundaries.

        While there are fewer than ``n_shards``, the largest splittable shard is halved.
        """
        indices = [0, *(bisect_left(self.bounds, point) for point in split_points)]
        while len(indices) <= min(n_shards, len(self.stretches)):
            splittable = (pair for pair in pairwise(indices) if pair[1] - pair[0] > 1)
            start, end = max(
                splittable, key=lambda pair: self.bounds[pair[1]] - self.bounds[pair[0]]
            )
            midpoint = (self.bounds[start] + self.bounds[end]) // 2
            indices = sorted(
                [*indices, bisect_left(self.bounds, midpoint, start + 1, end - 1)]
            )
        ranges_by_shard = (
            self.stretches[start:end] for start, end in pairwise(indices)
        )
        return [
            KeyRange(
                ranges[0].low,
                ranges[-1].high,
                sum(r.size for r in ranges),
                sum(r.n_rows for r in ranges),
            )
            for ranges in ranges_by_shard
        ]


def _select_with_key_and_size(docs: DataFrame, group_key: Sql) -> DataFrame:
    size = f"octet_length(text) + {RECORD_HEADER_BYTES}L"
    return select_texts(docs).selectExpr(
        "*", f"coalesce(bigint({group_key}), 0) AS key", f"{size} AS size"
    )


def _split_ranges(rows: DataFrame, coarse_ranges: Sequence[KeyRange]) -> list[KeyRange]:
    """Split each sorted key range into about ``FAN_OUT`` equal-width buckets and aggregate the rows in each."""
    bucket_specs = ", ".join(
        f"array({r.low}L, {r.high}L, {((r.high - r.low) // FAN_OUT).bit_length()})"
        for r in coarse_ranges
    )
    low, high, shift = (f"array({bucket_specs})[place][{field}]" for field in range(3))
    indexed = rows.withColumn("place", expr(_key_range_index(coarse_ranges)))
    buckets = indexed.groupBy(
        "place",
        expr(f"IF(key BETWEEN {low} AND {high}, shiftright(key, int({shift})), NULL)"),
    )
    bucket_stats = buckets.agg(
        F.min("key"), F.max("key"), F.sum("size"), count("*")
    ).collect()
    return sorted(
        KeyRange(*stats) for _, bucket, *stats in bucket_stats if bucket is not None
    )


def _key_range_index(key_ranges: Sequence[KeyRange]) -> Sql:
    return _lookup_by_key_range(
        key_ranges, [str(index) for index in range(max(len(key_ranges), 1))]
    )


def _lookup_by_key_range(key_ranges: Sequence[KeyRange], values: Sequence[Sql]) -> Sql:
    """Build an expression that selects the value for the last range starting at or before the row's key."""
    return range_lookup(
        "key", [f"{key_range.low}L" for key_range in key_ranges[1:]], values
    )
