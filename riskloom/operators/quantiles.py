"""Exact quantiles for groups of any size, computed by iterative histogram refinement instead of sorting.

The first scan counts each group's values in logarithmic buckets. Only the few buckets that contain a target
rank are kept, and each further scan subdivides them until they are small enough to count by distinct value.
This takes two scans for millions of rows and three or four for trillions. Each scan is a plain partial
aggregation, so no task ever holds a whole group, and ties add no cost.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, literal, sum_preceding, over_clause
from riskloom.operators.columns import aggregate, unpivot_numeric, with_columns
from riskloom.operators.joins import LookupTable

BUCKETS_PER_DOUBLING = 64
BUCKETS_PER_ZOOM = 4096
COUNTABLE_ROWS = 200_000


def values_at_ranks(
    df: DataFrame, group_by: Sequence[str], value: Sql, ranks: Mapping[str, Sql]
) -> DataFrame:
    """Return one row per group with the ``group_by`` columns, the non-null count ``n`` and the value at each named rank.

    Each rank is a zero-based expression in ``n``; an out-of-range rank yields null. Values keep their
    type, so 64-bit integers stay exact. Rows with a null grouping key are dropped.
    """
    keys = [ident(name) for name in group_by]
    values_df = df.selectExpr(*keys, f"{value} AS _value").dropna()
    contains_any_rank = " OR ".join(map(_bucket_contains_rank, ranks.values()))

    def find_target_buckets(bucketed_df: DataFrame) -> DataFrame:
        agg_exprs = {
            "_inside": "count(*)",
            "_low": "min(_value)",
            "_high": "max(_value)",
        }
        buckets_df = aggregate(
            bucketed_df, [*group_by, "n", "_below", "_bucket"], agg_exprs
        ).repartition(*keys)
        offset_exprs = {
            "n": f"coalesce(n, sum(_inside) {over_clause([*group_by, '_below'])})",
            "_below": f"_below + {sum_preceding('_inside', [*group_by, '_below'], '_low')}",
        }
        return (
            with_columns(buckets_df, offset_exprs)
            .where(contains_any_rank)
            .drop("_bucket")
        )

    initial_exprs = {
        "n": "bigint(NULL)",
        "_below": "0L",
        "_bucket": _logarithmic_bucket(),
    }
    buckets_df = find_target_buckets(with_columns(values_df, initial_exprs))
    is_final_pass = False
    while not is_final_pass:
        bucket_lookup = LookupTable.of(buckets_df)
        is_final_pass = bucket_lookup.table.where(f"NOT {_is_countable()}").isEmpty()
        candidates_df = bucket_lookup.attach(values_df, group_by, "inner").where(
            "_value BETWEEN _low AND _high"
        )
        buckets_df = find_target_buckets(
            with_columns(candidates_df, {"_bucket": _refined_bucket()})
        )
    value_exprs = {
        name: f"max(IF({_bucket_contains_rank(rank)}, _low, NULL))"
        for name, rank in ranks.items()
    }
    return aggregate(buckets_df, [*group_by, "n"], value_exprs)


def group_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: Sql,
    probabilities: Mapping[str, float],
) -> DataFrame:
    """Return the ``group_by`` columns and the named, linearly interpolated quantiles for each group with non-null values."""
    ranks, quantile_exprs = {}, []
    for i, (name, probability) in enumerate(probabilities.items()):
        position = f"({literal(float(probability))} * (n - 1))"
        lower, upper = f"_lower_{i}", f"_upper_{i}"
        ranks |= {lower: f"floor({position})", upper: f"ceil({position})"}
        quantile_exprs.append(
            f"{_interpolate(lower, upper, f'({position} % 1)')} AS {ident(name)}"
        )
    return values_at_ranks(df, group_by, f"double({value})", ranks).selectExpr(
        *map(ident, group_by), *quantile_exprs
    )


def column_quantiles(
    df: DataFrame, names: Sequence[str], probabilities: Sequence[float]
) -> dict[str, tuple[float, ...]]:
    """Return the exact quantiles of each column's finite values. Columns with no finite values are omitted."""
    if not names:
        return {}
    named_probabilities = {
        f"q{i}": probability for i, probability in enumerate(probabilities)
    }
    quantiles_df = group_quantiles(
        unpivot_numeric(df, names), ["column_no"], "value", named_probabilities
    )
    return {
        names[column_no]: tuple(quantiles)
        for column_no, *quantiles in quantiles_df.collect()
    }


def _bucket_contains_rank(rank: Sql) -> Sql:
    return f"(({rank}) >= _below AND ({rank}) < _below + _inside)"


def _logarithmic_bucket() -> Sql:
    """Return the signed log-scale bucket expression. Every nonzero double exceeds 2**-1100 in magnitude, so the offset keeps signs separate."""
    return f"signum(_value) * rint((log2(abs(double(_value))) + 1100) * {BUCKETS_PER_DOUBLING})"


def _is_countable() -> Sql:
    return f"(_inside <= {COUNTABLE_ROWS} OR _high / 2 = _low / 2)"


def _refined_bucket() -> Sql:
    fraction = "(_value / 2 - _low / 2) / (_high / 2 - _low / 2)"
    return f"IF({_is_countable()}, _value, floor({fraction} * {BUCKETS_PER_ZOOM}))"


def _interpolate(lower: Sql, upper: Sql, fraction: Sql) -> Sql:
    """Interpolate linearly. Values of opposite sign use a weighted sum, since their difference could overflow."""
    weighted_sum = f"{lower} * (1 - {fraction}) + {upper} * {fraction}"
    return f"IF({lower} < 0 AND {upper} > 0, {weighted_sum}, {lower} + ({upper} - {lower}) * {fraction})"
