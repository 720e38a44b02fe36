"""Outlier treatment and scaling.

Each operator computes statistics for all its columns in shared scans, then transforms them in a single projection.
The columns are cast to double, with NaN and infinities replaced by null; existing nulls are preserved.
"""

import math
import sys
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, literal
from riskloom.functions.values import clip, finite, snap_to_zero
from riskloom.operators.columns import (
    aggregate,
    as_finite_doubles,
    map_columns,
    with_columns,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.profile import ColumnSummary, summarize
from riskloom.operators.quantiles import column_quantiles, group_quantiles

NEAR_OVERFLOW_THRESHOLD = 0.99 * sys.float_info.max
TAIL_QUANTILES = (0.001, 0.999)


def replace_outliers_with_median(
    df: DataFrame,
    columns: Sequence[str],
    max_z: float = 3.0,
    summaries: Mapping[str, ColumnSummary] | None = None,
) -> DataFrame:
    """Replace values more than ``max_z`` standard deviations from the column mean with the column median.

    Pass precomputed ``summaries`` to save a scan.
    """
    summaries = summaries or summarize(df, columns)
    outlier_cols = [name for name in columns if _has_outliers(summaries[name], max_z)]
    exprs = {}
    for name, (median,) in column_quantiles(df, outlier_cols, [0.5]).items():
        mean = literal(summaries[name].mean)
        max_deviation = literal(max_z * summaries[name].std)
        exprs[name] = (
            f"IF(abs({ident(name)} - {mean}) > {max_deviation}, {literal(median)}, {ident(name)})"
        )
    return _transform_finite_columns(df, columns, exprs)


def clip_to_iqr_bounds(
    df: DataFrame,
    columns: Sequence[str],
    iqr_multiplier: float = 1.5,
    spare_zero_range: bool = False,
) -> DataFrame:
    """Clip each column to ``iqr_multiplier`` interquartile ranges (IQR) below Q1 and above Q3.

    A column with zero IQR becomes constant, which erases rare flags; set ``spare_zero_range`` to leave
    such columns unclipped.
    """
    exprs = {}
    for name, (q1, q3) in column_quantiles(df, columns, [0.25, 0.75]).items():
        margin = iqr_multiplier * (q3 - q1)
        if margin or not spare_zero_range:
            exprs[name] = clip(ident(name), literal(q1 - margin), literal(q3 + margin))
    return _transform_finite_columns(df, columns, exprs)


def standardize(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column to mean 0 and population standard deviation 1; a constant column becomes 0."""
    exprs = {}
    for name, summary in summarize(df, columns).items():
        if summary.std:
            z_score = (
                f"({ident(name)} - {literal(summary.mean)}) / {literal(summary.std)}"
            )
            exprs[name] = (
                finite(z_score) if math.isinf(summary.high - summary.low) else z_score
            )
        else:
            exprs[name] = f"IF({ident(name)} IS NULL, NULL, 0D)"
    return map_columns(
        _transform_finite_columns(df, columns, exprs), columns, snap_to_zero
    )


def clip_extreme_columns(
    df: DataFrame, columns: Sequence[str], trigger: float = NEAR_OVERFLOW_THRESHOLD
) -> DataFrame:
    """Winsorize the top and bottom 0.1% of each column whose largest finite magnitude exceeds ``trigger``."""
    return clip_to_bounds(df, columns, compute_clip_bounds(df, columns, trigger))


def compute_clip_bounds(
    df: DataFrame, columns: Sequence[str], trigger: float = NEAR_OVERFLOW_THRESHOLD
) -> dict[str, Sequence[float]]:
    """Return the ``TAIL_QUANTILES`` of each column whose largest finite magnitude exceeds ``trigger``."""
    extreme_cols = [
        name
        for name, s in summarize(df, columns).items()
        if s.count and s.magnitude > trigger
    ]
    return column_quantiles(df, extreme_cols, TAIL_QUANTILES)


def clip_to_bounds(
    df: DataFrame, columns: Sequence[str], bounds: Mapping[str, Sequence[float]]
) -> DataFrame:
    """Cast the given columns to finite doubles, and clip those with a lower and upper bound in ``bounds``."""
    exprs = {
        name: clip(ident(name), literal(low), literal(high))
        for name, (low, high) in bounds.items()
    }
    return _transform_finite_columns(df, columns, exprs)


def clip_extreme_groups(
    df: DataFrame,
    group_col: str,
    value_col: str,
    trigger: float = NEAR_OVERFLOW_THRESHOLD,
) -> DataFrame:
    """Like ``clip_extreme_columns``, for long-format data with one feature per group. Adds an ``is_extreme`` flag."""
    value = ident(value_col)
    finite_df = as_finite_doubles(df, [value_col])
    extreme_df = finite_df.where(f"abs({value}) > {literal(trigger)}")
    extreme_groups = LookupTable.of(
        aggregate(extreme_df, [group_col], {"_beyond": "count(*)"})
    )
    quantiles = dict(zip(("_floor", "_ceiling"), TAIL_QUANTILES, strict=True))
    bounds = LookupTable.of(
        group_quantiles(
            extreme_groups.attach(finite_df, [group_col], "inner"),
            [group_col],
            value,
            quantiles,
        )
    )
    exprs = {
        value_col: clip(value, "_floor", "_ceiling"),
        "is_extreme": "_floor IS NOT NULL",
    }
    return with_columns(bounds.attach(finite_df, [group_col]), exprs).drop(*quantiles)


def _transform_finite_columns(
    df: DataFrame, columns: Sequence[str], exprs: Mapping[str, Sql]
) -> DataFrame:
    return with_columns(as_finite_doubles(df, columns), exprs)


def _has_outliers(summary: ColumnSummary, max_z: float) -> bool:
    return (
        summary.varies
        and max(summary.high - summary.mean, summary.mean - summary.low)
        > max_z * summary.std
    )
