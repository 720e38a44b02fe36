"""Counts, min/max, moments and quantiles computed for many columns at once."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.sql import typed_array, ident, literal, over_clause
from riskloom.operators.columns import (
    aggregate,
    as_finite_doubles,
    create_local_df,
    unpivot_numeric,
    with_columns,
)
from riskloom.operators.quantiles import column_quantiles
from riskloom.runtime import run_concurrently

PROFILE_PER_MILLE = (1, 250, 500, 750, 999)

# Beyond these limits a naive sum loses significant digits, or a sum of squares overflows.
_SAFE_OFFSET_TO_RANGE = 1e4
_SAFE_MAGNITUDE = 1e140

_MATRIX_VALUES = 2**17
_MOMENTS_SCHEMA = "column_no bigint, n_rows bigint, n bigint, least double, most double, centre double, squares double"


@dataclass(frozen=True)
class ColumnSummary:
    """Summary statistics of a column's finite values. If it has none, all fields except the counts are ``None``."""

    rows: int = 0
    count: int = 0
    low: float | None = None
    high: float | None = None
    mean: float | None = None
    std: float | None = None

    @property
    def varies(self) -> bool:
        return self.low != self.high

    @property
    def magnitude(self) -> float | None:
        return max(abs(self.low), abs(self.high)) if self.count else None

    @property
    def variance(self) -> float | None:
        return self.std * self.std if self.count else None


def summarize(df: DataFrame, names: Sequence[str]) -> dict[str, ColumnSummary]:
    """Summarize numeric or boolean columns in one scan; ``std`` is the population standard deviation.

    Ill-conditioned columns (far from zero relative to their range, or near overflow) are centered, scaled
    and scanned again to preserve the precision of their mean and standard deviation.
    """
    return _summarize(df, names, _scan_summaries)


def summarize_wide(df: DataFrame, names: Sequence[str]) -> dict[str, ColumnSummary]:
    """Vectorized ``summarize`` for hundreds of columns: reduce matrices instead of unpivoting to one row per value.

    Counts and min/max match ``summarize``; means and standard deviations may differ by rounding error.
    """
    return _summarize(df, names, _scan_summaries_vectorized) if names else {}


def _summarize(
    df: DataFrame,
    names: Sequence[str],
    scan_fn: Callable[..., dict[str, ColumnSummary]],
) -> dict[str, ColumnSummary]:
    summaries = scan_fn(df, names)
    ill_conditioned = {
        name: summary
        for name, summary in summaries.items()
        if _is_ill_conditioned(summary)
    }
    if ill_conditioned:
        scaling_params = {
            name: (s.low / 2 + s.high / 2, s.high / 2 - s.low / 2)
            for name, s in ill_conditioned.items()
        }
        scaled_exprs = {
            name: f"({ident(name)} - {literal(center)}) / {literal(scale)}"
            for name, (center, scale) in scaling_params.items()
        }
        for name, scaled in scan_fn(
            with_columns(df, scaled_exprs), list(scaled_exprs)
        ).items():
            center, scale = scaling_params[name]
            summaries[name] = replace(
                ill_conditioned[name],
                mean=center + scale * scaled.mean,
                std=scale * scaled.std,
            )
    return summaries


def profile_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return one row per column with its counts, min/max, moments and exact quantiles ``q001`` to ``q999``."""
    probabilities = [per_mille / 1000 for per_mille in PROFILE_PER_MILLE]
    summaries, quantiles = run_concurrently(
        df.sparkSession,
        lambda: summarize(df, names),
        lambda: column_quantiles(df, names, probabilities),
    )
    null_quantiles = [None] * len(probabilities)
    rows = [
        (
            name,
            s.count,
            s.rows - s.count,
            s.low,
            s.high,
            s.magnitude,
            s.mean,
            s.std,
            *quantiles.get(name, null_quantiles),
        )
        for name, s in summaries.items()
    ]
    schema = (
        "column_name string, n_values bigint, n_nulls bigint, min_value double, max_value double, "
        "max_abs double, mean_value double, std_value double, "
    ) + ", ".join(f"q{per_mille:03} double" for per_mille in PROFILE_PER_MILLE)
    return create_local_df(df.sparkSession, rows, schema)


def estimate_quantiles(
    df: DataFrame,
    names: Sequence[str],
    per_mille: Sequence[int] = PROFILE_PER_MILLE,
    relative_error: float = 0.0002,
) -> DataFrame:
    """Return one row per column and quantile, with an ``estimate`` whose relative rank error is at most ``relative_error``.

    The estimates come from bounded-size sketches, which are built in one scan and merged by tree aggregation.
    """
    finite_df = as_finite_doubles(df, names).selectExpr(
        *(f"{ident(n)} AS c{i}" for i, n in enumerate(names))
    )
    counts, estimates = run_concurrently(
        df.sparkSession,
        lambda: finite_df.selectExpr(
            *(f"count({name})" for name in finite_df.columns)
        ).first(),
        lambda: finite_df.approxQuantile(
            finite_df.columns, [level / 1000 for level in per_mille], relative_error
        ),
    )
    rows = [
        (name, level, count, values[i] if values else None)
        for name, count, values in zip(names, counts, estimates, strict=True)
        for i, level in enumerate(per_mille)
    ]
    schema = "column_name string, per_mille int, n_values bigint, estimate double"
    return create_local_df(df.sparkSession, rows, schema)


def _scan_summaries(df: DataFrame, names: Sequence[str]) -> dict[str, ColumnSummary]:
    is_constant = "min(value) = max(value)"
    agg_exprs = {
        "rows": "count(*)",
        "count": "count(value)",
        "low": "min(value)",
        "high": "max(value)",
        "mean": f"IF({is_constant}, min(value), avg(value))",
        "std": f"IF({is_constant}, 0D, stddev_pop(value))",
    }
    summary_rows = aggregate(
        unpivot_numeric(df, names), ["column_no"], agg_exprs
    ).collect()
    return dict.fromkeys(names, ColumnSummary()) | {
        names[i]: ColumnSummary(*values) for i, *values in summary_rows
    }


def _scan_summaries_vectorized(
    df: DataFrame, names: Sequence[str]
) -> dict[str, ColumnSummary]:
    n_cols = len(names)
    chunk_size = max(_MATRIX_VALUES // n_cols, 1)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        n_rows, n, (running_mean, sum_sq_dev) = (
            0,
            np.zeros(n_cols, np.int64),
            np.zeros((2, n_cols)),
        )
        mins = maxs = np.full(n_cols, np.nan)
        for chunk in (
            batch[0].slice(offset, chunk_size)
            for batch in batches
            for offset in range(0, len(batch), chunk_size)
        ):
            values = (
                chunk.flatten()
                .to_numpy(zero_copy_only=False, writable=True)
                .reshape(-1, n_cols)
            )
            missing = ~np.isfinite(values)
            np.putmask(values, missing, np.nan)
            mins = np.fmin(mins, np.fmin.reduce(values))
            maxs = np.fmax(maxs, np.fmax.reduce(values))
            chunk_counts = len(values) - missing.sum(axis=0)
            with np.errstate(over="ignore", invalid="ignore"):
                np.putmask(values, missing, 0.0)
                chunk_mean = values.sum(axis=0) / np.maximum(chunk_counts, 1)
                values -= chunk_mean
                np.putmask(values, missing, 0.0)
                delta, weight = chunk_mean - running_mean, chunk_counts / np.maximum(
                    n + chunk_counts, 1
                )
                sum_sq_dev += (
                    np.einsum("ij,ij->j", values, values) + n * weight * delta * delta
                )
                running_mean += weight * delta
            n_rows, n = n_rows + len(values), n + chunk_counts
        counts = {
            "column_no": np.arange(n_cols),
            "n_rows": np.full(n_cols, n_rows),
            "n": n,
        }
        stats = {
            "least": mins,
            "most": maxs,
            "centre": running_mean,
            "squares": sum_sq_dev,
        }
        yield pa.record_batch(
            counts | {name: pa.array(stat, mask=n == 0) for name, stat in stats.items()}
        )

    moments_df = df.selectExpr(
        f"{typed_array(map(ident, names), 'double')} AS values"
    ).mapInArrow(compute_partition_moments, _MOMENTS_SCHEMA)
    window = over_clause(["column_no"])
    is_constant = "min(least) = max(most)"
    with_mean_df = with_columns(
        moments_df,
        {"overall": f"try_divide(sum(n * centre) {window}, sum(n) {window})"},
    )
    agg_exprs = {
        "rows": "sum(n_rows)",
        "count": "sum(n)",
        "low": "min(least)",
        "high": "max(most)",
        "mean": f"IF({is_constant}, min(least), min(overall))",
        "std": f"IF({is_constant}, 0D, sqrt(try_divide(sum(squares + n * pow(centre - overall, 2)), sum(n))))",
    }
    summary_rows = aggregate(with_mean_df, ["column_no"], agg_exprs).collect()
    return dict.fromkeys(names, ColumnSummary()) | {
        names[i]: ColumnSummary(*values) for i, *values in summary_rows
    }


def _is_ill_conditioned(summary: ColumnSummary) -> bool:
    if not summary.varies:
        return False
    return summary.magnitude > min(
        _SAFE_MAGNITUDE, _SAFE_OFFSET_TO_RANGE * (summary.high - summary.low)
    )
