"""Arithmetic and statistics across the columns of one row, all within generated code.

The statistics skip nulls. Those built on deviations take the row's ``mean`` as an argument, so that it can
be a column computed once beforehand.
"""

from collections.abc import Sequence

from riskloom.functions.sql import Sql, literal


def ratio(numerator: Sql, denominator: Sql) -> Sql:
    """A quotient that is null for a zero divisor, whether or not ANSI mode is on."""
    return f"try_divide({numerator}, {denominator})"


def time_decay(amount: Sql, duration: Sql) -> Sql:
    """An amount that fades as the duration, of either sign, grows."""
    return ratio(amount, f"1 + abs({duration})")


def indicator(condition: Sql) -> Sql:
    """1 if the condition holds; 0 if it fails or is unknown."""
    return f"IF({condition}, 1, 0)"


def strict_mean(values: Sequence[Sql], weights: Sequence[float] | None = None) -> Sql:
    """A plain or weighted mean that is null as soon as one value is."""
    weights = weights or [1] * len(values)
    terms = (
        f"{literal(float(weight))} * {value}"
        for weight, value in zip(weights, values, strict=True)
    )
    return f"(({' + '.join(terms)}) / {literal(float(sum(weights)))})"


def row_count(values: Sequence[Sql]) -> Sql:
    """The number of values that are not null."""
    return (
        "(" + (" + ".join(f"int({value} IS NOT NULL)" for value in values) or "0") + ")"
    )


def row_sum(values: Sequence[Sql]) -> Sql:
    """The total, with null as 0. Whole numbers add up as ``bigint``."""
    return (
        "(" + (" + ".join(f"coalesce({value}, 0L)" for value in values) or "0L") + ")"
    )


def row_mean(values: Sequence[Sql]) -> Sql:
    """The mean; null without any value."""
    return ratio(row_sum(values), row_count(values))


def row_min(values: Sequence[Sql]) -> Sql:
    """The smallest value; null without any."""
    return f"least({', '.join(values)}, NULL)"


def row_max(values: Sequence[Sql]) -> Sql:
    """The largest value; null without any."""
    return f"greatest({', '.join(values)}, NULL)"


def row_stddev(values: Sequence[Sql], mean: Sql) -> Sql:
    """The sample standard deviation; null below two values."""
    return _shape_statistic(
        values,
        2,
        f"sqrt({_sum_deviation_powers(values, mean, 2)} / ({row_count(values)} - 1))",
    )


def row_skewness(values: Sequence[Sql], mean: Sql, count: Sql) -> Sql:
    """The bias-corrected skew of ``count`` values; null below three."""
    shape = ratio(
        _sum_deviation_powers(values, mean, 3),
        f"pow({_sum_deviation_powers(values, mean, 2)}, 1.5D)",
    )
    return _shape_statistic(
        values, 3, f"{count} * sqrt({count} - 1) / ({count} - 2) * {shape}"
    )


def row_kurtosis(values: Sequence[Sql], mean: Sql, count: Sql) -> Sql:
    """The bias-corrected excess kurtosis of ``count`` values; null below four."""
    n = f"double({count})"
    shape = ratio(
        _sum_deviation_powers(values, mean, 4),
        f"pow({_sum_deviation_powers(values, mean, 2)}, 2)",
    )
    excess = f"({n} - 1) * ({n} * ({n} + 1) * {shape} - 3 * ({n} - 1)) / (({n} - 2) * ({n} - 3))"
    return _shape_statistic(values, 4, excess)


def _sum_deviation_powers(values: Sequence[Sql], mean: Sql, power: int) -> Sql:
    return row_sum([" * ".join([f"({value} - {mean})"] * power) for value in values])


def _shape_statistic(values: Sequence[Sql], minimum: int, formula: Sql) -> Sql:
    """``formula``, but null with too few values and exactly 0 if they are all equal."""
    if len(values) < minimum:
        return "double(NULL)"
    return (
        f"CASE WHEN {row_count(values)} < {minimum} THEN NULL "
        f"WHEN {row_min(values)} = {row_max(values)} THEN 0D ELSE {formula} END"
    )
