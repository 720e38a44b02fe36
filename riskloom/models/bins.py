"""Feature binning with candidate split thresholds computed once per boosted model.

MLlib recomputes the thresholds on every fit by sorting a sample of each feature, which takes longer than training a
batch of shallow trees. Passing it bin indices instead of raw values makes that sort negligible.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.models.examples import FEATURES_COL

# Match the MLlib defaults.
N_BINS = 32
SAMPLE_ROWS = 10_000

BIN_INDICES_COL = "bin_numbers"


def to_feature_major(values: pa.Array) -> np.ndarray:
    """Return a view of equal-length arrays with shape ``(n_features, n_rows)``."""
    return values.flatten().to_numpy().reshape(len(values), -1).T


@dataclass(frozen=True)
class Bins:
    """Ascending upper bin edges for each feature, excluding the last bin."""

    edges: Sequence[np.ndarray]

    @classmethod
    def fit(cls, df: DataFrame, n_rows: int, seed: int) -> Self:
        """Fit quantile bins on about ``SAMPLE_ROWS`` rows. The minimum (the missing-value sentinel) has its own bin."""

        def compute_edges(values: np.ndarray) -> np.ndarray:
            edges = np.unique(values)
            if len(edges) > N_BINS:
                edges = np.unique(
                    np.sort(values)[np.arange(N_BINS - 1) * len(values) // (N_BINS - 1)]
                )
            return edges[edges < values.max()]

        def compute_partition_edges(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            features = np.hstack([to_feature_major(batch[0]) for batch in batches])
            yield pa.record_batch(
                {
                    "edges": pa.array(
                        map(compute_edges, features), pa.list_(pa.float64())
                    )
                }
            )

        sample_df = df.sample(min(SAMPLE_ROWS / n_rows, 1.0), seed).select(
            vector_to_array(FEATURES_COL)
        )
        edge_rows = (
            sample_df.repartition(1)
            .mapInArrow(compute_partition_edges, "edges array<double>")
            .collect()
        )
        return cls([np.array(row["edges"]) for row in edge_rows])

    def numbers(self) -> Column:
        """Return a column that maps each value in ``features`` to its one-byte bin index."""
        edges = self.edges

        @arrow_udf("array<tinyint>")
        def to_bin_indices(values: pa.Array) -> pa.Array:
            indices = np.stack(
                list(map(np.searchsorted, edges, to_feature_major(values))),
                axis=1,
                dtype=np.int8,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, indices.size + 1, len(edges)), indices.ravel()
            )

        return to_bin_indices(vector_to_array(FEATURES_COL))

    def number(self, feature: int, value: float) -> int:
        """Return the index of the bin containing ``value``."""
        return int(np.searchsorted(self.edges[feature], value))

    def threshold(self, feature: int, bin_threshold: float) -> float:
        """Convert a split threshold on bin indices to the equivalent threshold on raw feature values."""
        return float(self.edges[feature][int(bin_threshold)])
