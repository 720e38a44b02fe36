"""Assemble a DataFrame into null-free feature vectors for MLlib training."""

import math
from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.ml.feature import ElementwiseProduct
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.functions.sql import Sql, typed_array, ident, literal
from riskloom.functions.values import finite
from riskloom.operators.columns import FLOATING_TYPES, columns_of_type, select_columns
from riskloom.operators.splits import FOLD_COL
from riskloom.runtime import checkpoint

FEATURES_COL = "features"

# Sentinel below every real value, so that a single tree split can isolate missing values.
TREE_MISSING_VALUE = -1e300

# Training makes hundreds of passes over the data, so partitions are sized by value count (rows x features).
MIN_VALUES_PER_TASK = 400_000
MAX_VALUES_PER_TASK = 16_000_000
MIN_ROWS_PER_TREE_TASK = 4_000


def feature_array_expr(
    df: DataFrame, feature_cols: Sequence[str], fill_value: float = TREE_MISSING_VALUE
) -> Sql:
    """Build a double array from numeric and boolean columns, using ``fill_value`` for null, NaN and infinities."""
    float_cols = set(columns_of_type(df, FLOATING_TYPES))
    exprs = (
        finite(ident(name)) if name in float_cols else f"double({ident(name)})"
        for name in feature_cols
    )
    return typed_array(
        (f"coalesce({expr}, {literal(fill_value)})" for expr in exprs), "double"
    )


def with_feature_vector(df: DataFrame, array_expr: Sql) -> DataFrame:
    """Convert an array of doubles to an MLlib vector in the ``features`` column."""
    return df.withColumn(FEATURES_COL, array_to_vector(F.expr(array_expr)))


def tasks_for_values(n_rows: int, width: int) -> int:
    n_values = n_rows * width
    return max(
        math.isqrt(n_values // MIN_VALUES_PER_TASK), n_values // MAX_VALUES_PER_TASK, 1
    )


def num_tree_partitions(n_rows: int, width: int) -> int:
    """Return the partition count for tree training.

    Each task shuffles a histogram per feature and node, so only more rows, not more features, amortize that overhead.
    """
    return max(
        math.isqrt(n_rows // MIN_ROWS_PER_TREE_TASK),
        n_rows * width // MAX_VALUES_PER_TASK,
        1,
    )


def estimate_forest_cache_bytes(n_rows: int, width: int, n_trees: int) -> int:
    """Estimate MLlib's forest training cache: per row, four small objects plus an integer per feature and per tree."""
    return n_rows * (88 + 4 * (width + n_trees))


def checkpoint_for_training(df: DataFrame, id_column: str, n_values: int) -> DataFrame:
    """Repartition and checkpoint ``df`` with a partition count sized for ``n_values`` total values."""
    return repartition_and_checkpoint(df, id_column, tasks_for_values(n_values, 1))


def repartition_and_checkpoint(
    df: DataFrame, id_column: str, n_partitions: int, joined_to: DataFrame | None = None
) -> DataFrame:
    """Hash-partition by id, sort within partitions and checkpoint, so that seeded training is reproducible.

    MLlib seeds its sampling per partition, so ``n_partitions`` should depend only on the data, not on the cluster.
    If given, ``joined_to`` is co-partitioned and joined on the id, so rows are still shuffled only once.
    """
    partitioned_df = df.repartition(n_partitions, ident(id_column))
    if joined_to is not None:
        # Force a sort-merge join: Spark estimates an array as one element and would wrongly broadcast a packed table.
        partitioned_df = partitioned_df.join(
            joined_to.repartition(n_partitions, ident(id_column)).hint("merge"),
            id_column,
        )
    # Coalesce because Spark would otherwise repartition a join of single-partition inputs.
    return checkpoint(
        partitioned_df.coalesce(n_partitions).sortWithinPartitions(ident(id_column))
    )


@dataclass(frozen=True)
class TrainingData:
    """Rows with an id, a nullable 0/1 ``label``, and a ``features`` vector of length ``width``."""

    rows: DataFrame
    id_column: str
    label: str
    width: int
    class_counts: tuple[int, int] | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        id_column: str,
        label: str,
        feature_cols: Sequence[str],
        keep: Sequence[str] = (),
        sizing: Callable[[int, int], int] = tasks_for_values,
    ) -> Self:
        """Assemble and checkpoint the features, retaining the ``keep`` columns. ``sizing`` sets the partition count."""
        features_df = select_columns(
            with_feature_vector(df, feature_array_expr(df, feature_cols)),
            [id_column, label, *keep, FEATURES_COL],
        )
        return cls(
            repartition_and_checkpoint(
                features_df, id_column, sizing(df.count(), len(feature_cols))
            ),
            id_column,
            label,
            len(feature_cols),
        )

    def where(self, condition: Sql) -> Self:
        return replace(self, rows=self.rows.where(condition), class_counts=None)

    def training_sets(self, n_folds: int) -> dict[int, Self]:
        """Map each ``fold`` to the rows of all other folds, computing all class counts in a single scan."""
        counts = self.labelled.groupBy(FOLD_COL, ident(self.label)).count().collect()

        def exclude_fold(held_out: int) -> Self:
            class_counts = (
                sum(
                    n
                    for fold, label, n in counts
                    if fold != held_out and label == target
                )
                for target in (0, 1)
            )
            return replace(
                self.where(f"{FOLD_COL} != {held_out}"),
                class_counts=tuple(class_counts),
            )

        return {fold: exclude_fold(fold) for fold in range(1, n_folds + 1)}

    def count_classes(self) -> tuple[int, int]:
        """Return the negative and positive row counts."""
        count_exprs = (f"count_if({ident(self.label)} = {target})" for target in (0, 1))
        return self.class_counts or tuple(self.rows.selectExpr(*count_exprs).first())

    def positive_rate(self) -> float | None:
        """Return the fraction of labelled rows that are positive, or ``None`` if no rows are labelled."""
        negatives, positives = self.count_classes()
        return positives / (negatives + positives) if negatives or positives else None

    def blanked(self, feature_indices: Collection[int]) -> Self:
        """Zero out the given features. The others keep their indices, so seeded sampling is unaffected."""
        mask = Vectors.dense(
            [float(i not in feature_indices) for i in range(self.width)]
        )
        product = ElementwiseProduct(
            scalingVec=mask, inputCol="_whole", outputCol=FEATURES_COL
        )
        return replace(
            self,
            rows=product.transform(
                self.rows.withColumnRenamed(FEATURES_COL, "_whole")
            ).drop("_whole"),
        )

    def materialized(self, keep: Sequence[str] = ()) -> Self:
        """Checkpoint the features to compute them once and truncate the lineage that MLlib ships with every stage."""
        columns = [self.id_column, self.label, *keep, FEATURES_COL]
        return replace(self, rows=checkpoint(select_columns(self.rows, columns)))

    @property
    def labelled(self) -> DataFrame:
        return self.rows.where(f"{ident(self.label)} IS NOT NULL")

    @property
    def for_mllib(self) -> DataFrame:
        """The ``features`` and ``label`` columns of the labelled rows."""
        return self.labelled.selectExpr(FEATURES_COL, f"{ident(self.label)} AS label")
