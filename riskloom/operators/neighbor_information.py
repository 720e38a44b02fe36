"""Estimate mutual information with a binary label from k-nearest-neighbour distances instead of bins (Ross, 2014).

A row's radius is the distance to its k-th nearest neighbour of the same class (k = 3 by default). The fewer rows of
the other class fall within it, the more informative the feature. Duplicate values and ties are all counted, so no
jitter is needed and results are deterministic.

All features are processed together, and none is sorted in a single task:

1. Duplicate values within a class are aggregated into one weighted point, which handles constants and hot values.
2. The points are indexed by a range sort and split into slightly overlapping blocks. A window per block gives the radii.
3. The bounds of each radius are sorted together with the points. The difference between the running counts at the two
   bounds is the number of rows within the radius.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from riskloom.functions.sql import Sql, ident, literal, over_clause
from riskloom.operators.columns import aggregate, unpivot_numeric, with_columns
from riskloom.operators.ranking import with_row_index, with_running_totals

# Sentinel for missing values, so that they form their own cluster.
MISSING_VALUE = -999.0
BLOCK_POINTS = 100_000

_POINT_KEYS = ("column_no", "label", "value")
_MAGNITUDE_MASK = np.int64(2**63 - 1)
# Coefficients of the asymptotic digamma series by power of 1/x, and the shift that keeps it accurate for small x.
_DIGAMMA_SERIES = {1: -1 / 2, 2: -1 / 12, 4: 1 / 120, 6: -1 / 252, 8: 1 / 240}
_DIGAMMA_SHIFT = 10


def knn_mutual_information(
    df: DataFrame, names: Sequence[str], label: str, n_neighbors: int = 3
) -> DataFrame:
    """Return ``(column_no, score)`` over the labelled rows, with scores in nats and floored at 0.

    The result is empty if either class has fewer than two rows.
    """
    labelled_df = df.where(f"{ident(label)} IS NOT NULL")
    class_sizes = labelled_df.selectExpr(
        *(f"count_if({ident(label)} = {class_value})" for class_value in (0, 1))
    ).first()
    if min(class_sizes) < 2:
        return df.where("false").selectExpr("0 AS column_no", "0D AS score")
    values_df = unpivot_numeric(labelled_df, names, [label]).selectExpr(
        "column_no",
        f"{ident(label)} AS label",
        f"coalesce(value, {literal(MISSING_VALUE)}) + 0D AS value",
    )
    counts_df = _count_within_radius(
        _with_radius(aggregate(values_df, _POINT_KEYS, {"n": "count(*)"}), n_neighbors)
    )
    class_digamma = _digamma(f"IF(label = 1, {class_sizes[1]}L, {class_sizes[0]}L)")
    terms_df = with_columns(
        counts_df,
        {
            "term": f"{_digamma('same_class')} - {class_digamma} - {_digamma('any_class')}"
        },
    )
    score = f"greatest({_digamma(f'{sum(class_sizes)}L')} + sum(n * term) / sum(n), 0D)"
    return aggregate(terms_df, ["column_no"], {"score": score})


def _with_radius(points_df: DataFrame, n_neighbors: int) -> DataFrame:
    """Add each point's ``radius``. Only the point itself and ``n_neighbors`` points on either side need checking."""
    block_size = max(BLOCK_POINTS, n_neighbors)
    block_ids = f"sequence(greatest(position - {n_neighbors}, 0) div {block_size}, (position + {n_neighbors}) div {block_size})"
    blocks_df = with_row_index(points_df, _POINT_KEYS, "position").selectExpr(
        "*", f"explode({block_ids}) AS block"
    )
    block_window = over_clause(["column_no", "label", "block"], "value")
    lag_exprs = (
        f"lag(struct(value, n), {offset}) {block_window}"
        for offset in range(-n_neighbors, n_neighbors + 1)
        if offset
    )
    candidates_df = with_columns(
        blocks_df,
        {"others": f"array(struct(value, n - 1 AS n), {', '.join(lag_exprs)})"},
    )
    distances = (
        f"array_repeat(abs(other.value - value), int(least(other.n, {n_neighbors})))"
    )
    knn_distances = f"slice(sort_array(flatten(transform(array_compact(others), other -> {distances}))), 1, {n_neighbors})"
    return candidates_df.where(f"block = position div {block_size}").selectExpr(
        *_POINT_KEYS, "n", f"array_max({knn_distances}) AS radius"
    )


def _count_within_radius(points_df: DataFrame) -> DataFrame:
    """Count the ``same_class`` and ``any_class`` neighbours within each point's radius, excluding the row itself."""
    upper_bound_udf = arrow_udf(_radius_upper_bound, "double")
    bounds_df = points_df.withColumns(
        {
            "low": -upper_bound_udf(-col("value"), "radius"),
            "high": upper_bound_udf("value", "radius"),
        }
    )
    events_df = bounds_df.selectExpr(
        *_POINT_KEYS,
        "n",
        "stack(3, low + 0D, -1, value, 0, high + 0D, 1) AS (at, side)",
    )
    count_exprs = {
        "rows": "IF(side = 0, n, 0)",
        "positives": "IF(side = 0, n * label, 0)",
    }
    cumulative_df = with_running_totals(
        events_df, ["column_no", "at", "side"], count_exprs
    ).where("side != 0")
    range_counts_df = aggregate(
        cumulative_df,
        [*_POINT_KEYS, "n"],
        {name: f"sum(side * {name})" for name in count_exprs},
    )
    neighbor_counts = {
        "same_class": "IF(label = 1, positives, rows - positives) - 1",
        "any_class": "rows - 1",
    }
    return with_columns(range_counts_df, neighbor_counts)


def _radius_upper_bound(values: pa.Array, radii: pa.Array) -> pa.Array:
    """Return the largest double whose *floating-point* distance above each value is within its radius.

    ``value + radius`` may round to either side of this bound, which is right where the neighbour that defined the
    radius lies. The bound is therefore found by binary search over the doubles' ordered bit patterns.
    """

    def to_sortable_bits(bits: np.ndarray) -> np.ndarray:
        return bits ^ (bits >> 63 & _MAGNITUDE_MASK)

    center = values.to_numpy()
    radius = radii.to_numpy()
    low = to_sortable_bits(center.view(np.int64))
    high = np.full(len(center), np.inf).view(np.int64)
    with np.errstate(over="ignore"):
        for _ in range(64):
            mid = (low & high) + ((low ^ high) >> 1)
            is_within = to_sortable_bits(mid).view(np.float64) - center <= radius
            low, high = np.where(is_within, mid, low), np.where(is_within, high, mid)
    return pa.array(to_sortable_bits(low).view(np.float64))


def _digamma(count: Sql) -> Sql:
    """Build a SQL approximation of the digamma function, accurate to 12 decimal places for ``count >= 1``."""
    shifted = f"({count} + {_DIGAMMA_SHIFT}D)"
    series = " + ".join(
        f"{literal(coeff)} / pow({shifted}, {power})"
        for power, coeff in _DIGAMMA_SERIES.items()
    )
    return f"(ln({shifted}) + {series} - {' - '.join(f'1D / ({count} + {step})' for step in range(_DIGAMMA_SHIFT))})"
