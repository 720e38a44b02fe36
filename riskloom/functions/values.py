"""Expressions for cleaning and parsing scalar values. The library always represents missing values as null."""

from collections.abc import Mapping

from riskloom.functions.sql import Sql, literal

INTEGER_PATTERN = r"\A[+-]?[0-9]++\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"

EPSILON = 1e-9


def finite(value: Sql) -> Sql:
    """Return ``value`` as a double, replacing NaN and positive or negative infinity with null.

    This relies on ``inf - inf`` being NaN. Unlike a conditional, this form lets Spark evaluate ``value`` once, in
    a separate generated method, which keeps wide projections small enough for the JIT compiler.
    """
    return f"nanvl(({value}) + (({value}) - ({value})), NULL)"


def without_nan(value: Sql) -> Sql:
    """Replace NaN with null, leaving infinities unchanged."""
    return f"IF(isnan({value}), NULL, {value})"


def null_if_sentinel(value: Sql, sentinel: float | str) -> Sql:
    """Replace a missing-value sentinel with null."""
    return f"IF({value} = {literal(sentinel)}, NULL, {value})"


def snap_to_zero(value: Sql) -> Sql:
    """Replace magnitudes below ``EPSILON`` with zero to remove floating-point rounding error."""
    return f"IF(abs({value}) < {literal(EPSILON)}, 0D, {value})"


def clip(value: Sql, low: Sql, high: Sql) -> Sql:
    """Clip ``value`` to the given bounds. Null values stay null, and null bounds are ignored."""
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def is_decimal(text: Sql) -> Sql:
    """Check whether ``text`` consists of ASCII digits with an optional sign, fraction and exponent."""
    return f"({text} RLIKE {literal(DECIMAL_PATTERN)})"


def parse_integer(text: Sql, sql_type: str = "bigint") -> Sql:
    """Parse ``text`` as an integer, returning null if it is malformed or overflows ``sql_type``."""
    return f"IF({text} RLIKE {literal(INTEGER_PATTERN)}, try_cast({text} AS {sql_type}), NULL)"


def parse_decimal(text: Sql) -> Sql:
    """Parse ``text`` as a finite double, or return null. Unlike a cast, this rejects ``NaN``, ``1d`` and ``0x1p3``."""
    return f"IF({is_decimal(text)}, {finite(f'try_cast({text} AS double)')}, NULL)"


def coerce_number(text: Sql, value_map: Mapping[str, float] | None = None) -> Sql:
    """Trim ``text`` and parse it as a double. ``value_map`` can map strings such as ``Y`` or ``N`` to numbers."""
    trimmed = f"trim({text})"
    if not value_map:
        return parse_decimal(trimmed)
    when_clauses = " ".join(
        f"WHEN {literal(key)} THEN {literal(float(value))}"
        for key, value in value_map.items()
    )
    return f"CASE {trimmed} {when_clauses} ELSE {parse_decimal(trimmed)} END"
