"""Statistical tests of whether a token was drawn uniformly at random from the alphabet of its encoding.

Each test returns a p-value under that null hypothesis, so ordinary identifiers get small values and keys get large
ones. Tokens for which it is rejected are classified as non-random; the rest are treated as secrets. The
Benjamini-Hochberg procedure sets the threshold to control the false discovery rate: the fraction of truly random
tokens among those classified as non-random. It is stratified by encoding and power-of-two length bucket, because the
tests gain power with length, and many easily rejected long identifiers must not relax the threshold for short keys.
"""

import math
from collections.abc import Mapping
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase, digits
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, typed_array, literal, over_clause
from riskloom.llm.expressions import chi_squared_sf, let, normal_sf


class Encoding(NamedTuple):
    name: str
    alphabet: str


# Ordered by alphabet size: a token is assigned the first encoding that contains all of its characters.
ENCODINGS = (
    Encoding("decimal", digits),
    Encoding("hex", digits + "abcdef"),
    Encoding("upper_hex", digits + "ABCDEF"),
    Encoding("base32", "234567" + ascii_uppercase),
    Encoding("base36", digits + ascii_lowercase),
    Encoding("upper_base36", digits + ascii_uppercase),
    Encoding("base62", digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64", "+/" + digits + ascii_uppercase + ascii_lowercase),
    Encoding("base64url", "-_" + digits + ascii_uppercase + ascii_lowercase),
)
_CHARACTER_CLASSES = ("[0-9]", "[A-Z]", "[a-z]", "[+/_-]")

# P-values are rounded up to a log-scale grid to bound the histogram size, however large the stratum.
_GRID_STEPS_PER_BIT = 8
_MIN_P_VALUE = 2.0**-64


def detect_encoding(token: Sql) -> Sql:
    """Return the index of the token's encoding in ``ENCODINGS``, or null if none matches."""
    branches = (
        f"WHEN {token} RLIKE '^[{encoding.alphabet}]+$' THEN {index}"
        for index, encoding in enumerate(ENCODINGS)
    )
    return f"CASE {' '.join(branches)} END"


def randomness_p_values(token: Sql, encoding_index: Sql) -> Sql:
    """Return an array of p-values for the uniformity, runs and serial correlation tests."""
    return let(
        f"array({_uniformity_test(token)}, {_runs_test()}, {_serial_correlation_test()})",
        alphabet=f"array({', '.join(literal(encoding.alphabet) for encoding in ENCODINGS)})[{encoding_index}]",
        centred=f"transform(split({token}, ''), symbol -> instr(alphabet, symbol) - (length(alphabet) + 1) / 2)",
        products="transform(slice(centred, 2, size(centred)), (later, at) -> centred[at] * later)",
    )


def score_randomness(token: Sql) -> Sql:
    """Return the token's ``stratum`` and ``surprise`` (-log2 p in grid steps), or null if no encoding matches.

    The three p-values are combined with Simes' method, which stays valid although the runs and serial correlation
    tests are positively dependent.
    """
    sorted_p_values = f"sort_array({randomness_p_values(token, 'encoding')})"
    combined_p_value = (
        f"array_min(transform({sorted_p_values}, (p, place) -> 3 * p / (place + 1)))"
    )
    surprisal = f"int(-{_GRID_STEPS_PER_BIT} * log2(greatest({combined_p_value}, {literal(_MIN_P_VALUE)})))"
    stratum = f"length(bin(length({token}))) * {len(ENCODINGS)} + encoding"
    score = f"IF(encoding IS NULL, NULL, named_struct('stratum', {stratum}, 'surprise', {surprisal}))"
    return let(score, encoding=detect_encoding(token))


@dataclass(frozen=True)
class RandomnessThresholds:
    """Per-stratum ``surprise`` thresholds for a corpus, at or above which a token is classified as non-random."""

    surprise_by_stratum: Mapping[int, int]

    @classmethod
    def fit(cls, scores: DataFrame, false_discovery_rate: float) -> Self:
        """Run the Benjamini-Hochberg procedure on the ``stratum`` and ``surprise`` of all tokens.

        Collects one row per stratum to the driver: at most 32 length buckets per encoding.
        """
        histogram = scores.groupBy("stratum", "surprise").count()
        rank = f"sum(count) {over_clause(['stratum'], 'surprise DESC')} / sum(count) {over_clause(['stratum'])}"
        significant = histogram.selectExpr("*", f"{rank} AS rank").where(
            f"pow(2, -surprise / {_GRID_STEPS_PER_BIT}) <= {literal(false_discovery_rate)} * rank"
        )
        return cls(dict(significant.groupBy("stratum").min("surprise").collect()))

    def is_random(self, token: Sql) -> Sql:
        """Return a predicate that is true if the token matches an encoding and its randomness is not rejected."""
        strata = self.surprise_by_stratum.keys()
        thresholds = self.surprise_by_stratum.values()
        threshold_map = f"map_from_arrays({typed_array(map(str, strata), 'int')}, {typed_array(map(str, thresholds), 'int')})"
        threshold = f"coalesce(try_element_at({threshold_map}, verdict.stratum), {literal(math.inf)})"
        return let(
            f"coalesce(verdict.surprise < {threshold}, false)",
            verdict=score_randomness(token),
        )


def _uniformity_test(token: Sql) -> Sql:
    """Run chi-squared tests on individual characters and on character classes; the latter suits short tokens."""
    n, k = f"length({token})", "length(alphabet)"
    symbol_count = f"octet_length({token}) - octet_length(replace({token}, symbol, ''))"
    symbol_squares = f"aggregate(split(alphabet, ''), 0D, (total, symbol) -> total + pow({symbol_count}, 2))"
    symbol_p_value = chi_squared_sf(f"{symbol_squares} * {k} / {n} - {n}", f"{k} - 1")
    class_squares = " + ".join(
        f"pow(regexp_count({token}, '{char_class}'), 2) / greatest(regexp_count(alphabet, '{char_class}'), 1)"
        for char_class in _CHARACTER_CLASSES
    )
    n_classes = " + ".join(
        f"int(alphabet RLIKE '{char_class}')" for char_class in _CHARACTER_CLASSES
    )
    class_p_value = chi_squared_sf(
        f"({class_squares}) * {k} / {n} - {n}", f"greatest({n_classes} - 1, 1)"
    )
    return f"least(1D, 2 * {symbol_p_value}, 2 * {class_p_value})"


def _runs_test() -> Sql:
    """Test runs above and below the alphabet's midpoint, which a random token crosses on half of its transitions."""
    crossings = "size(filter(products, product -> product < 0))"
    deviation = f"greatest(abs(2 * {crossings} - size(products)) - 1, 0)"
    return f"2 * {normal_sf(f'{deviation} / sqrt(size(products))')}"


def _serial_correlation_test() -> Sql:
    variance = "((pow(length(alphabet), 2) - 1) / 12)"
    product_sum = "aggregate(products, 0D, (total, product) -> total + product)"
    return f"2 * {normal_sf(f'abs({product_sum}) / {variance} / sqrt(size(products))')}"
