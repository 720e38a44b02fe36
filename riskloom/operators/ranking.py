"""Row numbering, top-N selection and deduplication without sorting a whole table or group in a single task."""

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import row_number

from riskloom.functions.sql import Sql, ident, column_list, over_clause
from riskloom.operators.columns import aggregate, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.runtime import checkpoint

# monotonically_increasing_id() stores the row number in these low bits and the partition ID in the upper bits.
_ROW_BITS = 33
ROW_IN_PARTITION = f"(monotonically_increasing_id() % {2**_ROW_BITS})"


def with_row_index(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive zero-based row index, ordered by columns that uniquely identify a row.

    The table is range-partitioned and sorted, and each partition numbers its own rows; only the partition sizes
    are collected, to compute offsets. The checkpoint fixes the range boundaries, which Spark derives by sampling.
    """
    sorted_df = df.orderBy(*map(ident, order_by))
    indexed_df = checkpoint(
        sorted_df.selectExpr("*", "monotonically_increasing_id() AS _serial")
    )
    partition_id = f"int(shiftright(_serial, {_ROW_BITS}))"
    partition_sizes = dict(indexed_df.groupBy(F.expr(partition_id)).count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=0,
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_id}]"
    )
    return with_columns(
        indexed_df, {output_col: f"{offset_expr} + _serial % {2**_ROW_BITS}"}
    ).drop("_serial")


def with_running_totals(
    df: DataFrame, order_by: Sequence[str], totals: Mapping[str, Sql]
) -> DataFrame:
    """Add cumulative sums of integer expressions, including the current row. Ties are ordered arbitrarily.

    As in ``with_row_index``, each range partition sums its own rows, and only the partition totals are collected.
    """
    sorted_df = df.orderBy(*map(ident, order_by))
    partitioned_df = checkpoint(
        sorted_df.selectExpr(
            "*", "spark_partition_id() AS _range", f"{ROW_IN_PARTITION} AS _serial"
        )
    )
    sums_df = aggregate(
        partitioned_df,
        ["_range"],
        {name: f"sum({expr})" for name, expr in totals.items()},
    )
    partition_sums = {row["_range"]: row.asDict() for row in sums_df.collect()}
    window = over_clause(["_range"], "_serial", "ROWS UNBOUNDED PRECEDING")

    def build_running_total(name: str) -> Sql:
        offsets = accumulate(
            (
                partition_sums.get(i, {}).get(name, 0)
                for i in range(max(partition_sums, default=0))
            ),
            initial=0,
        )
        return f"array({', '.join(f'{offset}L' for offset in offsets)})[_range] + sum({totals[name]}) {window}"

    return with_columns(
        partitioned_df, {name: build_running_total(name) for name in totals}
    ).drop("_range", "_serial")


def build_ranked_lookup(
    df: DataFrame, group_col: str, order_by: Sequence[str], output_col: str
) -> LookupTable:
    """Build a lookup table from ``df`` with a zero-based row number within each ``group_col`` value.

    Tables small enough to broadcast use a window function; larger ones use a range-partitioned sort.
    """
    lookup = LookupTable.of(df)
    if lookup.small:
        rank_expr = f"bigint(row_number() {over_clause([group_col], column_list(order_by))} - 1)"
        return LookupTable(
            checkpoint(with_columns(lookup.table, {output_col: rank_expr})), small=True
        )
    indexed_df = with_row_index(lookup.table, [group_col, *order_by], output_col)
    group_offsets = LookupTable.of(
        aggregate(indexed_df, [group_col], {"_start": f"min({ident(output_col)})"})
    )
    ranked_df = with_columns(
        group_offsets.attach(indexed_df, [group_col]),
        {output_col: f"{ident(output_col)} - _start"},
    )
    return LookupTable(ranked_df.drop("_start"), small=False)


def top_n_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows with a one-based rank in ``place``. Each task emits only its local top ``n``."""
    top_df = df.orderBy(*order_by).limit(n)
    return top_df.withColumn("place", row_number().over(Window.orderBy(*order_by)))


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sql, n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a one-based rank in ``place``.

    For ``n`` up to 1,000, Catalyst also applies the limit before the shuffle, so a hot key shuffles at most
    ``n`` rows per input partition.
    """
    return with_columns(
        df, {"place": f"row_number() {over_clause(keys, order_by)}"}
    ).where(f"place <= {n}")


def deduplicate_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Keep the first row per key, ordered by ``order_by``. Duplicates are also pruned before the shuffle."""
    ranked_df = with_columns(
        df, {"_rank": f"row_number() {over_clause(keys, column_list(order_by))}"}
    )
    return ranked_df.where("_rank = 1").drop("_rank")
