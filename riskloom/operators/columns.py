"""Helpers for selecting, deriving and reshaping columns."""

import logging
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    StructType,
)

from riskloom.functions.sql import Sql, typed_array, ident, literal
from riskloom.functions.values import finite, without_nan

logger = logging.getLogger(__name__)

NUMERIC_TYPES = (NumericType,)
FLOATING_TYPES = (DoubleType, FloatType)
BOOLEAN_TYPES = (BooleanType,)
TEXT_TYPES = (StringType,)


def columns_of_type(
    df: DataFrame, types: tuple[type, ...], exclude: Collection[str] = ()
) -> list[str]:
    """Return the columns of the given types, such as ``NUMERIC_TYPES + BOOLEAN_TYPES``, in schema order."""
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, types) and f.name not in exclude
    ]


def columns_matching(
    df: DataFrame, *, containing: str = "", prefix: str = ""
) -> list[str]:
    """Return the columns whose lowercase name matches the substring and prefix, in schema order."""
    return [
        name
        for name in df.columns
        if containing in name.lower() and name.lower().startswith(prefix)
    ]


def select_columns(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Select columns by name, quoting the names so they may contain dots or other special characters."""
    return df.selectExpr(*map(ident, columns))


def with_columns(df: DataFrame, exprs: Mapping[str, Sql]) -> DataFrame:
    """Add columns, or replace them in place, in a single projection. Expressions see the original values."""
    aliased = {name: f"{expr} AS {ident(name)}" for name, expr in exprs.items()}
    if aliased.keys().isdisjoint(df.columns):
        return df.selectExpr("*", *aliased.values()) if aliased else df
    return df.selectExpr(
        *({name: ident(name) for name in df.columns} | aliased).values()
    )


def map_columns(
    df: DataFrame, columns: Iterable[str], transform: Callable[[Sql], Sql]
) -> DataFrame:
    """Apply ``transform`` to each of the given columns, replacing it with the result."""
    return with_columns(df, {name: transform(ident(name)) for name in columns})


def aggregate(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Sql]
) -> DataFrame:
    """Group by ``keys`` and compute ``aggregates``, a mapping of output column names to SQL expressions."""
    agg_columns = [
        F.expr(f"{expr} AS {ident(name)}") for name, expr in aggregates.items()
    ]
    return df.groupBy(*map(ident, keys)).agg(*agg_columns)


def as_finite_doubles(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Cast the given columns to double, replacing NaN and infinities with null."""
    return map_columns(df, columns, lambda value: finite(f"double({value})"))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in all floating-point columns. Infinities are preserved."""
    return map_columns(df, columns_of_type(df, FLOATING_TYPES), without_nan)


def fill_constant(
    df: DataFrame, columns: Iterable[str], fill_value: str | float | bool
) -> DataFrame:
    """Fill nulls in the given columns with a constant."""
    return map_columns(
        df, columns, lambda value: f"coalesce({value}, {literal(fill_value)})"
    )


def booleans_to_int(df: DataFrame) -> DataFrame:
    """Cast all boolean columns to 0/1 integers."""
    return map_columns(
        df, columns_of_type(df, BOOLEAN_TYPES), lambda value: f"int({value})"
    )


def drop_duplicate_columns(df: DataFrame) -> DataFrame:
    """Drop duplicate columns with a warning, keeping the first. Names are case-insensitive, as in Spark."""
    first_positions: dict[str, int] = {}
    for position, name in enumerate(df.columns):
        if first_positions.setdefault(name.lower(), position) != position:
            logger.warning("Column %s occurs more than once; keeping the first", name)
    if len(first_positions) == len(df.columns):
        return df
    renamed_df = df.toDF(*(f"c{position}" for position in range(len(df.columns))))
    return renamed_df.selectExpr(
        *(f"c{i} AS {ident(df.columns[i])}" for i in first_positions.values())
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_columns(
    df: DataFrame, exprs: Iterable[Sql], value_type: str, id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one ``(*id_cols, column_no, value)`` row per input row and expression. ``column_no`` is 0-based.

    Aggregating by ``column_no`` takes a single scan and keeps the generated code small regardless of table
    width. It also distributes the final aggregation by column instead of running it in a single task.
    """
    quoted_id_cols = [ident(name) for name in id_cols]
    exprs = list(exprs)
    array_df = df.selectExpr(
        *quoted_id_cols, f"{typed_array(exprs, value_type)} AS _values"
    )
    # The outer variant stops Catalyst from building the array a second time just to check whether it is empty.
    generator = "posexplode_outer" if exprs else "posexplode"
    return array_df.selectExpr(
        *quoted_id_cols, f"{generator}(_values) AS (column_no, value)"
    )


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric or boolean columns as doubles, replacing NaN and infinities with null."""
    return map_columns(
        unpivot_columns(df, map(ident, columns), "double", id_cols), ["value"], finite
    )


def column_name_expr(columns: Sequence[str], column_no: Sql = "column_no") -> Sql:
    """Build an expression that maps a ``column_no`` from ``unpivot_columns`` back to its column name."""
    return f"{typed_array(map(literal, columns), 'string')}[{column_no}]"


def log_shape(row_count: int, step: str, df: DataFrame) -> DataFrame:
    """Log a DataFrame's shape. Jobs recount rows on every read and write; projections cannot change the count."""
    logger.info("After %s: %d rows, %d columns", step, row_count, len(df.columns))
    return df


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from local rows, such as a report with one row per column or trial."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
