"""Helpers for building Spark SQL expressions with safely quoted identifiers and literals."""

import math
import re
from collections.abc import Iterable, Sequence

Sql = str

_PLAIN_TEXT = re.compile(r"[^'\\$\x00-\x1f]*")


def ident(name: str) -> Sql:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column_list(names: Iterable[str]) -> Sql:
    """Return a comma-separated list of quoted column names."""
    return ", ".join(map(ident, names))


def literal(value: str | float | bool | None) -> Sql:
    """Render ``value`` as an exact SQL literal. Floats become doubles, never decimals."""
    if value is None:
        return "NULL"
    if isinstance(value, bool):
        return str(value).lower()
    if isinstance(value, str):
        # Hex-encode so that the SQL parser does not interpret quotes, escapes or ${variables} in the data.
        return (
            f"'{value}'"
            if _PLAIN_TEXT.fullmatch(value)
            else f"string(X'{value.encode().hex()}')"
        )
    if isinstance(value, int):
        return f"({value})"
    return f"({float(value)!r}D)" if math.isfinite(value) else f"double('{value}')"


def typed_array(items: Iterable[Sql], element_type: str) -> Sql:
    """Build an array expression that has the given element type even when empty."""
    elements = ", ".join(f"CAST({item} AS {element_type})" for item in items)
    return (
        f"array({elements})" if elements else f"CAST(array() AS array<{element_type}>)"
    )


def all_not_null(names: Iterable[str]) -> Sql:
    """Build a condition that is true when all the given columns are non-null."""
    return "(" + " AND ".join(f"{ident(name)} IS NOT NULL" for name in names) + ")"


def range_lookup(key: Sql, boundaries: Sequence[Sql], values: Sequence[Sql]) -> Sql:
    """Build a binary search for ``values[n]``, where ``n`` is the number of ascending ``boundaries`` <= ``key``."""
    if not boundaries:
        return values[0]
    mid = len(boundaries) // 2
    lower = range_lookup(key, boundaries[:mid], values[: mid + 1])
    upper = range_lookup(key, boundaries[mid + 1 :], values[mid + 1 :])
    return f"IF({key} >= {boundaries[mid]}, {upper}, {lower})"


def over_clause(
    partition_by: Iterable[str], order_by: Sql | None = None, frame: Sql = ""
) -> Sql:
    """Build an ``OVER`` clause. Callers must ensure that the window partitions are bounded in size."""
    order_clause = f"ORDER BY {order_by}" if order_by else ""
    return f"OVER (PARTITION BY {column_list(partition_by)} {order_clause} {frame})"


def sum_preceding(value: Sql, partition_by: Iterable[str], order_by: Sql) -> Sql:
    """Return the running total of ``value`` in the partition, excluding the current row (0 for the first row)."""
    return f"(sum({value}) {over_clause(partition_by, order_by, 'ROWS UNBOUNDED PRECEDING')} - {value})"
