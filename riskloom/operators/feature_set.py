"""Sets of named feature expressions that are added to a DataFrame together."""

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident
from riskloom.functions.values import finite
from riskloom.operators.columns import FLOATING_TYPES, columns_of_type, with_columns


@dataclass(frozen=True)
class FeatureSet:
    """SQL expressions keyed by feature name, plus their shared intermediate columns. Combine sets with ``|``."""

    formulas: Mapping[str, Sql]
    shared: Mapping[str, Sql] = field(default_factory=dict)

    def __or__(self, other: Self) -> Self:
        return type(self)(
            {**self.formulas, **other.formulas}, {**self.shared, **other.shared}
        )

    @property
    def synonyms(self) -> dict[str, str]:
        """Map each feature with a duplicate expression to the first feature that uses that expression."""
        canonical_names = {expr: name for name, expr in reversed(self.formulas.items())}
        return {
            name: canonical_names[expr]
            for name, expr in self.formulas.items()
            if canonical_names[expr] != name
        }

    def add_to(self, df: DataFrame) -> DataFrame:
        """Add the features without a shuffle. Each expression is evaluated once; NaN and infinities become null."""
        aliases = self.synonyms
        unique_exprs = {
            name: expr for name, expr in self.formulas.items() if name not in aliases
        }
        intermediate_df = with_columns(df, self.shared)
        float_cols = set(
            columns_of_type(with_columns(intermediate_df, unique_exprs), FLOATING_TYPES)
        )
        finite_exprs = {
            name: finite(expr) if name in float_cols else expr
            for name, expr in unique_exprs.items()
        }
        input_cols = (ident(name) for name in df.columns if name not in self.formulas)
        feature_cols = (
            f"{ident(aliases.get(name, name))} AS {ident(name)}"
            for name in self.formulas
        )
        return with_columns(intermediate_df, finite_exprs).selectExpr(
            *input_cols, *feature_cols
        )
