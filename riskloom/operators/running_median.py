"""Exact running median over the preceding rows of a series of any length.

Short series use a window function. That re-sorts the preceding values for every row, so long series are split
into blocks that are processed in parallel. The median can move only a bounded number of ranks within a block,
so each block needs just the preceding values in a band around their median and the count of values below it.
"""

import heapq
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, LongType, StructField, StructType

from riskloom.functions.sql import ident, sum_preceding, over_clause
from riskloom.operators.columns import (
    aggregate,
    select_columns,
    union_by_name,
    with_columns,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import with_row_index
from riskloom.runtime import checkpoint

WINDOW_ROWS = 1000
BLOCK_ROWS = 100_000
MAX_BLOCKS = 2048


def with_running_median(
    df: DataFrame, series: Sequence[str], order_by: str, value: str
) -> DataFrame:
    """Add ``n_before`` and ``median_before``: the count and median of the non-null values in preceding rows.

    ``order_by`` must be unique within each series, and the ``series`` columns must not be null.
    """
    sizes_df = aggregate(df, series, {"_series_rows": "count(*)"})
    long_series = LookupTable.of(sizes_df.where(f"_series_rows > {WINDOW_ROWS}"))
    max_series_rows = long_series.table.selectExpr("max(_series_rows)").first()[0]
    if max_series_rows is None:
        return _running_median_by_window(df, series, order_by, value)
    flagged_df = long_series.attach(df, series)
    short_df, long_df = (
        select_columns(flagged_df.where(f"_series_rows IS {null_check}"), df.columns)
        for null_check in ("NULL", "NOT NULL")
    )
    long_medians_df = _running_median_by_blocks(
        long_df, series, order_by, value, max(BLOCK_ROWS, max_series_rows // MAX_BLOCKS)
    )
    return _running_median_by_window(short_df, series, order_by, value).unionByName(
        long_medians_df
    )


def _running_median_by_window(
    df: DataFrame, series: Sequence[str], order_by: str, value: str
) -> DataFrame:
    window = over_clause(
        series, ident(order_by), "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    count = f"count({ident(value)}) {window}"
    median = f"percentile({ident(value)}, 0.5D) {window}"
    return with_columns(df, {"n_before": count, "median_before": median})


def _running_median_by_blocks(
    df: DataFrame, series: Sequence[str], order_by: str, value: str, block_rows: int
) -> DataFrame:
    chunked_df = _with_chunk_number(df, [*series, order_by], "_block", block_rows)
    blocks_df = union_by_name(
        [
            chunked_df,
            _replicate_median_candidates(
                chunked_df, series, order_by, value, block_rows
            ),
        ]
    )
    columns = df.columns
    added_fields = [
        StructField("n_before", LongType()),
        StructField("median_before", DoubleType()),
    ]
    return blocks_df.groupBy(*map(ident, series), "_block").applyInArrow(
        lambda block: _compute_block_medians(block, columns, order_by, value),
        StructType([*df.schema, *added_fields]).toNullable(),
    )


def _with_chunk_number(
    df: DataFrame, order_by: Sequence[str], name: str, rows: int
) -> DataFrame:
    return with_columns(
        with_row_index(df, order_by, name), {name: f"{name} DIV {rows}"}
    )


def _replicate_median_candidates(
    cut: DataFrame, series: Sequence[str], order_by: str, value: str, block_rows: int
) -> DataFrame:
    """Replicate the preceding values that each block needs, keyed by the target block.

    Rows are also bucketed into tiers by value. The counts per block and tier determine which tiers are near the
    median at the start of each block.
    """
    tiered_df = _with_chunk_number(
        cut.where(f"{ident(value)} IS NOT NULL"),
        [*series, value, order_by],
        "_tier",
        block_rows,
    )
    tier_counts_df = checkpoint(
        aggregate(tiered_df, [*series, "_tier", "_block"], {"_values": "count(*)"})
    )
    last_blocks_df = aggregate(cut, series, {"_last_block": "max(_block)"})
    tier_window = over_clause([*series, "_tier"], "_block")
    running_exprs = {
        "_in_tier": f"sum(_values) {tier_window}",
        "_until": f"coalesce(lead(_block) {tier_window}, _last_block)",
    }
    preceding_counts_df = (
        with_columns(tier_counts_df.join(last_blocks_df, list(series)), running_exprs)
        .where("_until > _block")
        .selectExpr(
            *map(ident, series),
            "_tier",
            "_in_tier",
            "explode(sequence(_block + 1, _until)) AS _target",
        )
    )
    rank_exprs = {
        "_omitted_below": sum_preceding("_in_tier", [*series, "_target"], "_tier"),
        "_earlier": f"sum(_in_tier) {over_clause([*series, '_target'])}",
    }
    max_rank_shift = block_rows // 2 + 2
    candidate_tiers_df = with_columns(preceding_counts_df, rank_exprs).where(
        f"_omitted_below <= _earlier / 2 + {max_rank_shift} AND _omitted_below + _in_tier >= _earlier / 2 - {max_rank_shift}"
    )
    # Every block needs the middle tier. Joining via the tier counts adds the source block to the join key to avoid skew.
    routes_df = candidate_tiers_df.join(tier_counts_df, [*series, "_tier"]).where(
        "_block < _target"
    )
    replicated_df = with_columns(
        tiered_df.join(routes_df, [*series, "_tier", "_block"]), {"_block": "_target"}
    )
    return select_columns(
        replicated_df, [*series, "_block", value, "_omitted_below", "_earlier"]
    )


def _compute_block_medians(
    block: pa.Table, columns: Sequence[str], order_by: str, value: str
) -> pa.Table:
    """Compute the running median for a block's rows with two heaps, seeded from the replicated candidates."""
    candidates = block.filter(block["_earlier"].is_valid())
    sorted_rows = (
        block.filter(block["_earlier"].is_null()).sort_by(order_by).select(columns)
    )
    n_omitted = min(candidates["_omitted_below"].to_pylist(), default=0)
    n_seen = max(candidates["_earlier"].to_pylist(), default=0)
    lower_heap = []
    upper_heap = sorted(candidates[value].to_pylist())
    counts, medians = [], []
    for current in sorted_rows[value].to_pylist():
        while n_omitted + len(lower_heap) < (n_seen + 1) // 2:
            heapq.heappush(lower_heap, -heapq.heappop(upper_heap))
        counts.append(n_seen)
        medians.append(
            None
            if not n_seen
            else -lower_heap[0] if n_seen % 2 else (upper_heap[0] - lower_heap[0]) / 2
        )
        if current is not None:
            heapq.heappush(upper_heap, -heapq.heappushpop(lower_heap, -current))
            n_seen += 1
    return sorted_rows.append_column(
        "n_before", pa.array(counts, pa.int64())
    ).append_column("median_before", pa.array(medians, pa.float64()))
