"""Target encoding expressions, with optional fold exclusion to prevent label leakage.

Each group has a *fold counts* array: its total labelled and positive row counts, followed by the same pair for
fold 1, fold 2 and so on. Excluding a fold is a subtraction, so a single aggregation supports the in-sample,
out-of-fold and nested variants of every encoding in this module.
"""

from collections.abc import Sequence
from typing import NamedTuple

from riskloom.functions.rowwise import ratio
from riskloom.functions.sql import Sql, literal


class LabelCounts(NamedTuple):
    """Counts of the labelled rows and positive rows available to an encoding."""

    rows: Sql
    positives: Sql

    @property
    def rate(self) -> Sql:
        return ratio(self.positives, self.rows)


def fold_count_aggregates(
    label: Sql, fold: Sql = "NULL", n_folds: int = 0
) -> list[Sql]:
    """Return the aggregate expressions for a fold counts array, in array order."""
    counts = [f"count({label})", f"count(IF({label} = 1, 1, NULL))"]
    for fold_id in range(1, n_folds + 1):
        counts.append(f"count(IF({fold} = {fold_id}, {label}, NULL))")
        counts.append(f"count(IF({fold} = {fold_id} AND {label} = 1, 1, NULL))")
    return counts


def out_of_fold_counts(
    fold_counts: Sql, excluded_folds: Sequence[Sql] = ()
) -> LabelCounts:
    """Return the label counts after subtracting ``excluded_folds``, which must be distinct.

    A null fold excludes nothing, and a null ``fold_counts`` array gives zero counts.
    """

    def build_count_expr(offset: int) -> Sql:
        indices = [str(offset), *(f"2 * {fold} + {offset}" for fold in excluded_folds)]
        return (
            "("
            + " - ".join(
                f"coalesce(get({fold_counts}, {index}), 0L)" for index in indices
            )
            + ")"
        )

    return LabelCounts(build_count_expr(0), build_count_expr(1))


def positive_rate(group: LabelCounts, min_rows: int = 2) -> Sql:
    """Return the group's positive rate, or null if it has fewer than ``min_rows`` labelled rows."""
    return f"IF({group.rows} >= {min_rows}, {group.rate}, NULL)"


def smoothed_rate(
    group: LabelCounts, total: LabelCounts, midpoint: float = 20, smoothing: float = 10
) -> Sql:
    """Blend the group and global rates with a sigmoid weight. They are weighted equally at ``midpoint`` rows."""
    weight = (
        f"(1 / (1 + exp(-({group.rows} - {literal(midpoint)}) / {literal(smoothing)})))"
    )
    return f"IF({group.rows} = 0, {total.rate}, {weight} * {group.rate} + (1 - {weight}) * {total.rate})"


def smoothed_mean(group: LabelCounts, total: LabelCounts) -> Sql:
    """Return the group rate, smoothed by adding the global rate as one pseudo-observation.

    Groups with fewer than two labelled rows get the global rate, since a single row would leak its own label.
    """
    return f"IF({group.rows} < 2, {total.rate}, ({group.positives} + {total.rate}) / ({group.rows} + 1))"


def weight_of_evidence(group: LabelCounts, total: LabelCounts) -> Sql:
    """Return the log ratio of the group's smoothed shares of positives and negatives, or 0 below two labelled rows."""
    positive_share = f"({group.positives} + 1) / ({total.positives} + 2)"
    negative_share = f"({group.rows} - {group.positives} + 1) / ({total.rows} - {total.positives} + 2)"
    return f"IF({group.rows} < 2, 0D, ln(({positive_share}) / ({negative_share})))"
