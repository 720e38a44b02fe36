"""Spark SQL expression builders for operators that run without Python UDFs."""

from riskloom.functions.sql import Sql

_CUMSUM_BLOCK_SIZE = 256
# Coefficients of the complementary error function, Abramowitz and Stegun 7.1.26.
_ERFC_SCALE = 0.3275911
_ERFC_COEFFICIENTS = (0.254829592, -0.284496736, 1.421413741, -1.453152027, 1.061405429)


def let(body: Sql, **bindings: Sql) -> Sql:
    """Bind named expressions for use in ``body``. Each is evaluated once and may reference earlier bindings.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def array_cumsum(array_expr: Sql) -> Sql:
    """Return the cumulative sums of an array. Appending copies the array, so long arrays are summed in blocks."""
    block_size = _CUMSUM_BLOCK_SIZE
    block_cumsum = (
        f"aggregate(slice(addends, stride_start + 1, {block_size}), array(element_at(totals, -1)),"
        " (sums, addend) -> concat(sums, array(element_at(sums, -1) + addend)))"
    )
    prefix_sums = (
        f"aggregate(sequence(0, size(addends), {block_size}), array(0L),"
        f" (totals, stride_start) -> concat(totals, slice({block_cumsum}, 2, {block_size})))"
    )
    return let(f"slice({prefix_sums}, 2, size(addends))", addends=array_expr)


def normal_sf(z: Sql) -> Sql:
    """Return the standard normal survival function, ``P(Z > z)``."""
    t = f"(1 / (1 + {_ERFC_SCALE}D * abs(z) / sqrt(2)))"
    polynomial = " + ".join(
        f"({coeff}D) * pow({t}, {power})"
        for power, coeff in enumerate(_ERFC_COEFFICIENTS, 1)
    )
    return let(
        f"abs(IF(z < 0, 1, 0) - ({polynomial}) * exp(-z * z / 2) / 2)", z=f"double({z})"
    )


def chi_squared_sf(statistic: Sql, dof: Sql) -> Sql:
    """Return the chi-squared survival function at ``statistic``, using the Wilson-Hilferty approximation."""
    variance = f"(2D / (9 * ({dof})))"
    return normal_sf(
        f"(cbrt(({statistic}) / ({dof})) - 1 + {variance}) / sqrt({variance})"
    )
