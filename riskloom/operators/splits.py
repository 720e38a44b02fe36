"""Seeded, exact-size cross-validation folds and holdout splits, assigned without a shuffle.

Rows are ordered by a hash of their ID, and the split boundaries are computed as exact quantiles of that hash.
Assignment is then a deterministic comparison that any later scan can repeat. It does not depend on
row order or partitioning, and ``xxhash64`` has no collisions between 64-bit IDs.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, literal
from riskloom.operators.columns import with_columns
from riskloom.operators.quantiles import values_at_ranks

FOLD_COL = "fold"


def random_sort_key(id_col: str, seed: int, salt: str) -> Sql:
    """Return a pseudo-random 64-bit sort key. Different salts give independent orderings for the same seed."""
    return f"xxhash64({literal(salt)}, {seed}L, {ident(id_col)})"


@dataclass(frozen=True)
class Folds:
    """Assigns each labelled row a fold from 1 to ``count``; unlabelled rows get null."""

    count: int
    formula: Sql

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the ``fold`` column to any table with the ID and label of the rows the folds were built from."""
        return with_columns(df, {FOLD_COL: self.formula})


def stratified_folds(
    df: DataFrame, id_col: str, label_col: str, n_folds: int, seed: int
) -> Folds:
    """Split the labelled rows into folds whose sizes differ by at most one within each class."""
    if n_folds < 2:
        raise ValueError(f"Cross-validation needs at least two folds, not {n_folds}.")
    sort_key = random_sort_key(id_col, seed, "folds")
    boundary_ranks = {f"start_{i}": f"n * {i} DIV {n_folds}" for i in range(1, n_folds)}
    when_clauses = []
    for row in values_at_ranks(df, [label_col], sort_key, boundary_ranks).collect():
        fold_index = " + ".join(
            f"int({sort_key} >= {row[boundary]}L)" for boundary in boundary_ranks
        )
        when_clauses.append(f"WHEN {literal(row[label_col])} THEN 1 + {fold_index}")
    return Folds(
        n_folds,
        (
            f"CASE {ident(label_col)} {' '.join(sorted(when_clauses))} END"
            if when_clauses
            else "int(NULL)"
        ),
    )


def holdout(
    df: DataFrame, id_col: str, label_col: str, seed: int, percent: int = 20
) -> Sql:
    """Return a predicate that is true for exactly ``percent`` percent of labelled rows (rounded up) and false otherwise."""
    if not 0 < percent < 100:
        raise ValueError(
            f"The holdout must be between 0 and 100 percent, not {percent}."
        )
    sort_key = random_sort_key(id_col, seed, "holdout")
    is_labelled = f"{ident(label_col)} IS NOT NULL"
    flagged_df = with_columns(df, {"_labelled": f"{ident(label_col)} * 0"})
    cutoff_rows = values_at_ranks(
        flagged_df, ["_labelled"], sort_key, {"last": f"(n * {percent} - 1) DIV 100"}
    ).collect()
    return (
        f"({is_labelled} AND {sort_key} <= {cutoff_rows[0]['last']}L)"
        if cutoff_rows
        else "false"
    )
