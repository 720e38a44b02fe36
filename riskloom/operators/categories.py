"""Unsupervised categorical encoders: ordinal (by sort order or first appearance) and one-hot.

Strings are compared exactly, so values that differ in case, whitespace or Unicode normalization are distinct levels.
"""

import hashlib
import re
from collections import Counter
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, column_list, literal
from riskloom.operators.columns import (
    aggregate,
    unpivot_columns,
    column_name_expr,
    with_columns,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import build_ranked_lookup

UNKNOWN = "Unknown"
MAX_INDICATORS = 10_000
_MAX_LEVEL_NAME_LENGTH = 48


def level_of(name: str, missing: str | None = UNKNOWN) -> Sql:
    """Return an expression that casts the column to string and replaces nulls with ``missing``."""
    return f"coalesce(string({ident(name)}), {literal(missing)})"


def distinct_levels(
    df: DataFrame, columns: Sequence[str], missing: str | None = UNKNOWN
) -> DataFrame:
    """Return the distinct ``(column_no, value)`` pairs of the given columns in a single scan."""
    return (
        unpivot_columns(df, (level_of(name, missing) for name in columns), "string")
        .dropna()
        .distinct()
    )


@dataclass(frozen=True)
class LabelEncoder:
    """Encodes each level as its zero-based index in the column's sorted vocabulary. Supports any cardinality."""

    names: Sequence[str]
    missing: str | None
    codes: LookupTable

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], missing: str | None = UNKNOWN
    ) -> Self:
        """Learn the vocabularies. With ``missing=None``, nulls are not treated as a level and are encoded as null."""
        levels_df = distinct_levels(df, columns, missing)
        return cls(
            columns,
            missing,
            build_ranked_lookup(levels_df, "column_no", ["value"], "code"),
        )

    def transform(self, df: DataFrame, suffix: str = "label") -> DataFrame:
        """Add ``<column>_<suffix>`` for every column. Unseen levels are encoded as null."""
        for name in self.names:
            df = self._codes_of(name, f"{name}_{suffix}").attach(
                df, {"value": level_of(name, self.missing)}
            )
        return df

    def _codes_of(self, name: str, output_col: str) -> LookupTable:
        column_filter = f"column_no = {self.names.index(name)}"
        code_expr = f"int(code) AS {ident(output_col)}"
        return self.codes.view(
            lambda table: table.where(column_filter).selectExpr("value", code_expr)
        )


@dataclass(frozen=True)
class FirstSeenEncoder:
    """Encodes one column's values from 0 in order of first appearance. Nulls and unseen values are encoded as -1."""

    name: str
    codes: LookupTable

    @classmethod
    def fit(cls, df: DataFrame, name: str, order_by: str) -> Self:
        values_df = df.selectExpr(
            "true AS _all", f"{ident(name)} AS _value", f"{ident(order_by)} AS _seen"
        )
        first_seen_df = aggregate(
            values_df.where("_value IS NOT NULL"),
            ["_all", "_value"],
            {"_seen": "min(_seen)"},
        )
        codes = build_ranked_lookup(first_seen_df, "_all", ["_seen", "_value"], "_code")
        return cls(name, codes.view(lambda table: table.select("_value", "_code")))

    def transform(self, df: DataFrame, output_col: str) -> DataFrame:
        encoded_df = self.codes.attach(df, {"_value": ident(self.name)})
        return with_columns(encoded_df, {output_col: "int(coalesce(_code, -1))"}).drop(
            "_code"
        )


class Indicator(NamedTuple):
    """A boolean ``column`` that is true where the ``source`` column equals ``level``."""

    source: str
    level: str
    column: str


@dataclass(frozen=True)
class OneHotEncoder:
    """Creates one boolean indicator column per level, ordered by source column and then by level."""

    indicators: Sequence[Indicator]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        reserved: Collection[str] = (),
        limit: int = MAX_INDICATORS,
    ) -> Self:
        """Learn the levels. Indicator names avoid collisions with existing columns and ``reserved`` names."""
        level_rows = distinct_levels(df, columns).limit(limit + 1).collect()
        if len(level_rows) > limit:
            raise ValueError(
                f"{list(columns)} have more than {limit} levels, too many for one column each. "
                "LabelEncoder and LabelTallies take vocabularies of any size."
            )
        levels = [
            (columns[column_no], level) for column_no, level in sorted(level_rows)
        ]
        name_counts = Counter(_base_indicator_name(*pair) for pair in levels)
        name_counts.update(name.lower() for name in (*df.columns, *reserved))
        return cls(
            [
                Indicator(
                    source, level, _unique_indicator_name(source, level, name_counts)
                )
                for source, level in levels
            ]
        )

    @property
    def columns(self) -> list[str]:
        return [indicator.column for indicator in self.indicators]

    def transform(self, df: DataFrame, keep_original: bool = False) -> DataFrame:
        """Add the indicator columns. An unseen level sets all indicators of its source column to false."""
        indicator_exprs = {
            column: f"{level_of(source)} = {literal(level)}"
            for source, level, column in self.indicators
        }
        encoded_df = with_columns(df, indicator_exprs)
        return (
            encoded_df
            if keep_original
            else encoded_df.drop(*{source for source, _, _ in self.indicators})
        )

    def true_cells(self, encoded_df: DataFrame, id_column: str) -> DataFrame:
        """Convert encoded data to sparse form: one ``(id, indicator_no, indicator_name)`` row per true indicator."""
        indicator_names = [f"{source}_{level}" for source, level, _ in self.indicators]
        index_exprs = []
        for _, group in groupby(
            enumerate(self.indicators), lambda item: item[1].source
        ):
            indices, indicators = zip(*group, strict=True)
            flags_expr = (
                f"array({column_list(indicator.column for indicator in indicators)})"
            )
            index_exprs.append(
                f"nullif(array_position({flags_expr}, true), 0) + {indices[0] - 1}"
            )
        sparse_df = unpivot_columns(
            encoded_df, index_exprs, "int", [id_column]
        ).dropna()
        return sparse_df.selectExpr(
            ident(id_column),
            "value AS indicator_no",
            f"{column_name_expr(indicator_names, 'value')} AS indicator_name",
        )


def _base_indicator_name(source: str, level: str) -> str:
    words = re.findall(r"[a-z0-9]+", level.lower())
    return f"{source.lower()}_{'_'.join(words)[:_MAX_LEVEL_NAME_LENGTH]}"


def _unique_indicator_name(source: str, level: str, name_counts: Counter) -> str:
    """Return a column name that needs no quoting, appending a hash of the source and level on collision."""
    base_name = _base_indicator_name(source, level)
    if name_counts[base_name] == 1:
        return base_name
    return (
        f"{base_name}_{hashlib.sha256(repr((source, level)).encode()).hexdigest()[:12]}"
    )
