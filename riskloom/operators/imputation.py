"""Mean and mode imputation of missing values, computed globally or per batch."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import range_lookup, ident, literal, over_clause
from riskloom.operators.columns import (
    aggregate,
    as_finite_doubles,
    unpivot_columns,
    select_columns,
    with_columns,
)
from riskloom.operators.profile import summarize
from riskloom.operators.ranking import with_row_index

BATCH_COL = "batch_no"

_PARTITION_COL = "_batch_partition"
_BATCH_WINDOW = over_clause([_PARTITION_COL, BATCH_COL])


def column_means(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the mean of each column's finite values, omitting columns that have none."""
    return {
        name: summary.mean
        for name, summary in summarize(df, columns).items()
        if summary.count
    }


def column_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each string column, omitting all-null columns. Ties go to the first in code point order."""
    counts_df = (
        unpivot_columns(df, map(ident, columns), "string")
        .dropna()
        .groupBy("column_no", "value")
        .count()
    )
    modes_df = aggregate(
        counts_df, ["column_no"], {"mode": "min(struct(-count, value)).value"}
    )
    return {columns[column_no]: mode for column_no, mode in modes_df.collect()}


def fill_nulls(
    df: DataFrame, fill_values: dict[str, float] | dict[str, str]
) -> DataFrame:
    """Fill nulls with a per-column constant, such as one fitted on another DataFrame."""
    return with_columns(
        df,
        {
            name: f"coalesce({ident(name)}, {literal(value)})"
            for name, value in fill_values.items()
        },
    )


def impute_mean(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace nulls, NaN and infinities with the column mean. The columns are cast to double."""
    return fill_nulls(as_finite_doubles(df, columns), column_means(df, columns))


def impute_mode(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls in string columns with the column mode."""
    return fill_nulls(df, column_modes(df, columns))


def with_batch_number(df: DataFrame, order_by: str, batch_size: int) -> DataFrame:
    """Add a 0-based ``batch_no`` by splitting the ordered rows into batches of ``batch_size``.

    Only ``order_by``, which must be unique, is sorted to find the batch boundaries. The full rows are shuffled once,
    into ordered partitions of whole batches, so neither ``fill_from_batch`` nor a sorted write needs another
    shuffle.
    """
    if batch_size < 1:
        raise ValueError(f"A batch needs at least one row, not {batch_size}.")
    keys_df = with_row_index(select_columns(df, [order_by]), [order_by], "_position")
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    batches_per_partition = (
        math.ceil(keys_df.count() / (batch_size * n_partitions)) or 1
    )
    boundary_rows = (
        keys_df.where(f"_position % {batches_per_partition * batch_size} = 0")
        .select("_position", ident(order_by))
        .collect()
    )
    boundaries = [literal(key) for _, key in sorted(boundary_rows)[1:]]
    partition_id = range_lookup(
        ident(order_by), boundaries, list(map(str, range(len(boundaries) + 1)))
    )
    partitioned_df = with_columns(df, {_PARTITION_COL: partition_id}).repartitionById(
        len(boundaries) + 1, _PARTITION_COL
    )
    row_index = f"row_number() {over_clause([_PARTITION_COL], ident(order_by))} - 1"
    return with_columns(
        partitioned_df,
        {
            BATCH_COL: f"{_PARTITION_COL} * {batches_per_partition}L + ({row_index}) DIV {batch_size}"
        },
    )


def fill_from_batch(
    batched_df: DataFrame, means: Sequence[str] = (), modes: Sequence[str] = ()
) -> DataFrame:
    """Fill nulls with the batch mean or mode, if the batch has any values. Mode ties go to the smallest value."""
    agg_exprs = {name: f"avg({ident(name)})" for name in means}
    agg_exprs |= {name: f"mode({ident(name)}, true)" for name in modes}
    fill_exprs = {
        name: f"coalesce({ident(name)}, {expr} {_BATCH_WINDOW})"
        for name, expr in agg_exprs.items()
    }
    return with_columns(batched_df, fill_exprs).drop(_PARTITION_COL)


def impute_batch_mean(
    df: DataFrame, columns: Sequence[str], order_by: str, batch_size: int
) -> DataFrame:
    """Apply mean imputation per batch, falling back to the global mean for batches with no finite values."""
    batched_df = with_batch_number(as_finite_doubles(df, columns), order_by, batch_size)
    return fill_nulls(
        fill_from_batch(batched_df, means=columns), column_means(df, columns)
    )


def impute_batch_mode(
    df: DataFrame, columns: Sequence[str], order_by: str, batch_size: int
) -> DataFrame:
    """Apply mode imputation per batch, falling back to the global mode for all-null batches."""
    batched_df = with_batch_number(df, order_by, batch_size)
    return fill_nulls(
        fill_from_batch(batched_df, modes=columns), column_modes(df, columns)
    )
