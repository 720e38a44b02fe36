"""Add group-level statistics to each row, even when the group sizes are heavily skewed.

Regular groups share a single window, so the table is shuffled once. A hot group is never processed in one task:
its statistics come from a partial aggregation, and its rows are numbered within range slices of the order column
and then offset by the row count of the preceding slices.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from riskloom.functions.sql import (
    Sql,
    all_not_null,
    ident,
    literal,
    sum_preceding,
    over_clause,
)
from riskloom.operators import joins
from riskloom.operators.columns import aggregate, select_columns, with_columns
from riskloom.operators.joins import HotKeys, LookupTable
from riskloom.operators.ranking import with_row_index
from riskloom.runtime import break_codegen_stage

MAX_SLICES = 8192
_SAMPLES_PER_SLICE = 100
_FULL_GROUP_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


@dataclass(frozen=True)
class GroupStatistics:
    """The statistics to compute per group, keyed by output column.

    ``aggregates`` are single aggregate calls such as ``max(amount)``; ``distinct_counts`` are expressions whose
    distinct non-null values are counted; ``position`` names the column for the 1-based row number within the group.
    """

    aggregates: Mapping[str, Sql] = field(default_factory=dict)
    distinct_counts: Mapping[str, Sql] = field(default_factory=dict)
    position: str | None = None

    def __or__(self, other: Self) -> Self:
        return type(self)(
            {**self.aggregates, **other.aggregates},
            {**self.distinct_counts, **other.distinct_counts},
            self.position or other.position,
        )


def with_group_statistics(
    df: DataFrame, keys: Sequence[str], order_by: str, statistics: GroupStatistics
) -> DataFrame:
    """Add group statistics to each row. ``order_by`` must be a numeric column that uniquely identifies a row.

    Rows with a null in any key belong to no group and get null statistics. For null-safe grouping, pack the
    keys into a single struct column.
    """
    has_null_key = f"NOT {all_not_null(keys)}"
    exprs = _window_formulas(keys, order_by, statistics)
    hot_keys = joins.find_hot_keys(df, keys)
    needs_salt = (
        has_null_key
        if hot_keys is None or statistics.position
        else f"{has_null_key} OR {hot_keys.condition}"
    )
    result_df = with_columns(
        df, {"_slice": f"IF({needs_salt}, xxhash64({ident(order_by)}), 0L)"}
    )

    if hot_keys and statistics.position:
        result_df = _with_ordered_slices(result_df, keys, order_by, hot_keys)
        exprs[statistics.position] += " + coalesce(_earlier_rows, 0L)"
    if hot_keys and (agg_exprs := _aggregate_formulas(statistics)):
        hot_stats_df = aggregate(
            df.where(hot_keys.condition),
            keys,
            {f"_hot{name}": expr for name, expr in agg_exprs.items()},
        )
        # Join the hot-key aggregates after the window, so their columns do not widen its shuffle and sort.
        windowed_df = with_columns(
            result_df, {f"_own{name}": expr for name, expr in exprs.items()}
        )
        result_df = break_codegen_stage(
            LookupTable.of(hot_stats_df).attach(windowed_df, keys)
        )
        result_df = with_columns(result_df, {"_is_hot": hot_keys.condition})
        exprs = {name: ident(f"_own{name}") for name in exprs}
        exprs |= {
            name: f"IF(_is_hot, {ident(f'_hot{name}')}, {exprs[name]})"
            for name in agg_exprs
        }

    masked_exprs = {
        name: f"IF({has_null_key}, NULL, {expr})" for name, expr in exprs.items()
    }
    return select_columns(
        with_columns(result_df, masked_exprs), [*df.columns, *masked_exprs]
    )


def with_group_number(df: DataFrame, keys: Sequence[str], output_col: str) -> DataFrame:
    """Assign consecutive 0-based group numbers in key order. Rows with a null key get null."""
    groups_df = select_columns(df, keys).where(all_not_null(keys)).distinct()
    return joins.skew_join(df, with_row_index(groups_df, keys, output_col), keys)


def find_duplicate_rows(
    df: DataFrame, keys: Sequence[str], order_by: str, count_col: str
) -> DataFrame:
    """The rows whose key values occur more than once, null equal to null, with that count in ``name``."""
    keyed_df = with_columns(
        df, {"_packed_key": f"struct({', '.join(map(ident, keys))})"}
    )
    counted_df = with_group_statistics(
        keyed_df, ["_packed_key"], order_by, GroupStatistics({count_col: "count(*)"})
    )
    return counted_df.where(f"{ident(count_col)} > 1").drop("_packed_key")


def _window_formulas(
    keys: Sequence[str], order_by: str, statistics: GroupStatistics
) -> dict[str, Sql]:
    partition_cols = [*keys, "_slice"]
    group_window = over_clause(
        partition_cols,
        ident(order_by) if statistics.position else None,
        _FULL_GROUP_FRAME,
    )
    exprs = {
        name: f"{agg_expr} {group_window}"
        for name, agg_expr in statistics.aggregates.items()
    }
    for name, value in statistics.distinct_counts.items():
        exprs[name] = f"bigint(size(collect_set({value}) {group_window}))"
    if statistics.position:
        exprs[statistics.position] = (
            f"bigint(row_number() {over_clause(partition_cols, ident(order_by))})"
        )
    return exprs


def _aggregate_formulas(statistics: GroupStatistics) -> dict[str, Sql]:
    distinct_exprs = {
        name: f"count(DISTINCT {value})"
        for name, value in statistics.distinct_counts.items()
    }
    return {**statistics.aggregates, **distinct_exprs}


def _with_ordered_slices(
    df: DataFrame, keys: Sequence[str], order_by: str, hot_keys: HotKeys
) -> DataFrame:
    """Split hot groups into consecutive range slices and add each slice's row offset as ``_earlier_rows``."""
    n_slices = min(MAX_SLICES, hot_keys.rows // joins.HOT_KEY_ROWS + 2)
    sample_df = df.where(hot_keys.condition).sample(
        min(1.0, n_slices * _SAMPLES_PER_SLICE / hot_keys.rows), seed=0
    )
    probabilities = ", ".join(literal(i / n_slices) for i in range(1, n_slices))
    boundaries = sample_df.selectExpr(
        f"percentile(double({ident(order_by)}), array({probabilities}))"
    ).first()[0] or [0.0]
    bucketizer = Bucketizer(
        splits=[-math.inf, *sorted(set(boundaries)), math.inf],
        inputCol="_order",
        outputCol="_range",
    )
    bucketed_df = bucketizer.transform(
        with_columns(df, {"_order": f"double({ident(order_by)})"})
    )
    sliced_df = with_columns(
        bucketed_df, {"_slice": f"IF({hot_keys.condition}, bigint(_range), _slice)"}
    )
    sizes_df = aggregate(
        sliced_df.where(hot_keys.condition), [*keys, "_slice"], {"_size": "count(*)"}
    )
    offsets_df = with_columns(
        sizes_df, {"_earlier_rows": sum_preceding("_size", keys, "_slice")}
    ).drop("_size")
    return LookupTable.of(offsets_df).attach(
        sliced_df.drop("_order", "_range"), [*keys, "_slice"]
    )
