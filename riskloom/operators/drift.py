"""Distribution drift of later batches relative to a baseline, such as a model's training data.

Both metrics are exact. Value counts for all columns and batches are computed in one shuffle, and the distinct numeric
values are then range-sorted once, so neither a hot value nor a high-cardinality column overloads a single task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import ident, literal
from riskloom.operators.columns import (
    NUMERIC_TYPES,
    aggregate,
    unpivot_columns,
    columns_of_type,
    column_name_expr,
    union_by_name,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import with_running_totals

# Added to the baseline and batch counts of every non-empty bin, so the logarithm stays finite if either is zero.
PSEUDO_COUNT = 0.5

_REPORT_KEYS = ("batch_name", "column_name")


def drift(
    baseline_df: DataFrame,
    batches: Mapping[str, DataFrame],
    columns: Sequence[str],
    n_bins: int = 10,
) -> DataFrame:
    """Compute drift metrics for each non-empty batch and column. Return no rows if the baseline is empty.

    ``stability_index`` is the population stability index (PSI). Nulls get their own bin, as does each distinct string.
    Numeric values are binned by their midrank in the baseline, with an extra bin for values above the baseline maximum.
    ``max_cdf_gap`` is the Kolmogorov-Smirnov distance between the non-null numeric values. It is null for string
    columns, or if the baseline or the batch has no such values.
    """
    datasets = enumerate([baseline_df, *batches.values()])
    combined_df = union_by_name(
        df.selectExpr(*map(ident, columns), f"{i} AS _side") for i, df in datasets
    )
    numeric_cols = [
        name for name in columns_of_type(baseline_df, NUMERIC_TYPES) if name in columns
    ]
    string_counts_df = _value_counts(
        combined_df,
        [name for name in columns if name not in numeric_cols],
        "string",
        len(batches),
    )
    binned_df = union_by_name(
        [
            _bin_numeric_values(
                _value_counts(combined_df, numeric_cols, "double", len(batches)),
                len(batches),
                n_bins,
            ),
            string_counts_df.withColumnRenamed("value", "bin"),
        ]
    )
    stack_args = ", ".join(
        f"{literal(name)}, n_{i}, gap_{i}" for i, name in enumerate(batches, 1)
    )
    stacked_df = binned_df.selectExpr(
        "*", f"stack({len(batches)}, {stack_args}) AS (batch_name, n, gap)"
    ).where("n_0 + n > 0")
    bin_counts_df = aggregate(
        stacked_df,
        [*_REPORT_KEYS, "bin"],
        {"in_base": "sum(n_0)", "in_batch": "sum(n)", "gap": "max(gap)"},
    )

    # Each dataset's proportions sum to 1, so the totals cancel out of the logarithm and a single pass is enough.
    p, q = (
        f"(in_{dataset} + {literal(PSEUDO_COUNT)})" for dataset in ("base", "batch")
    )
    null_rates = {
        f"{dataset}_null_share": f"try_divide(sum(IF(bin IS NULL, in_{dataset}, 0)), sum(in_{dataset}))"
        for dataset in ("base", "batch")
    }
    drift_metrics = {
        "stability_index": f"round(sum({q} * ln({q} / {p})) / sum({q}) - sum({p} * ln({q} / {p})) / sum({p}), 9)",
        "max_cdf_gap": "round(max(gap), 9)",
    }
    return aggregate(bin_counts_df, _REPORT_KEYS, null_rates | drift_metrics).dropna(
        subset=list(null_rates)
    )


def _value_counts(
    df: DataFrame, columns: Sequence[str], value_type: str, n_batches: int
) -> DataFrame:
    """Count the occurrences of each value per column: ``n_0`` for the baseline and ``n_1`` onward for the batches."""
    count_exprs = {f"n_{i}": f"count_if(_side = {i})" for i in range(n_batches + 1)}
    counts_df = aggregate(
        unpivot_columns(df, map(ident, columns), value_type, ["_side"]),
        ["column_no", "value"],
        count_exprs,
    )
    return counts_df.selectExpr(
        f"{column_name_expr(columns)} AS column_name", "value", *count_exprs
    )


def _bin_numeric_values(counts_df: DataFrame, n_batches: int, n_bins: int) -> DataFrame:
    """Assign each value a ``bin`` and compute the ``gap`` between each batch's CDF and the baseline's at that value."""
    dataset_ids = range(n_batches + 1)
    non_null_counts = {i: f"IF(value IS NULL, 0, n_{i})" for i in dataset_ids}
    cumulative_df = with_running_totals(
        counts_df,
        ["column_name", "value"],
        {f"up_to_{i}": non_null_counts[i] for i in dataset_ids},
    )
    column_stats = {
        f"start_{i}": f"min(up_to_{i} - {non_null_counts[i]})" for i in dataset_ids
    }
    column_stats |= {f"size_{i}": f"sum({non_null_counts[i]})" for i in dataset_ids}
    joined_df = LookupTable.of(
        aggregate(cumulative_df, ["column_name"], column_stats)
    ).attach(cumulative_df, ["column_name"])
    cdf_exprs = [f"try_divide(up_to_{i} - start_{i}, size_{i})" for i in dataset_ids]
    bin_expr = (
        f"{n_bins} * (2 * (up_to_0 - start_0) - n_0) div (2 * greatest(size_0, 1))"
    )
    return joined_df.selectExpr(
        "column_name",
        f"IF(value IS NULL, NULL, string({bin_expr})) AS bin",
        *(f"n_{i}" for i in dataset_ids),
        *(f"abs({cdf_exprs[i]} - {cdf_exprs[0]}) AS gap_{i}" for i in dataset_ids[1:]),
    )
