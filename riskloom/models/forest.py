"""Random forest that outputs the mean probability and the vote count of its trees."""

import re
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.functions.sql import ident, literal
from riskloom.models.bins import to_feature_major
from riskloom.models.classifier import DEFAULT_PROBABILITY
from riskloom.models.examples import FEATURES_COL, TrainingData
from riskloom.operators.columns import with_columns

_NODE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class VotingForest:
    """A fitted forest; ``model`` is ``None`` if there were no features or no labelled rows."""

    model: RandomForestRegressionModel | None

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``score`` (mean tree probability), ``n_votes`` (positive votes) and ``predicted`` (majority class)."""
        if self.model is None:
            return with_columns(
                df,
                {
                    "score": literal(DEFAULT_PROBABILITY),
                    "n_votes": "0",
                    "predicted": "0",
                },
            )
        forest = _FlattenedForest.of(self.model)

        @arrow_udf("score double, n_votes int")
        def predict(features: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                forest.poll(to_feature_major(features).T), ["score", "n_votes"]
            )

        predictions_df = df.withColumn("_poll", predict(vector_to_array(FEATURES_COL)))
        scored_df = with_columns(
            predictions_df, {"score": "_poll.score", "n_votes": "_poll.n_votes"}
        ).drop("_poll")
        return with_columns(
            scored_df, {"predicted": f"int(2 * n_votes > {len(forest.roots)})"}
        )


@dataclass(frozen=True)
class BaggedForest:
    """Independent trees, each trained on its own bootstrap sample with a random feature subset per split.

    They are fitted as regression trees. On 0/1 labels these choose the same splits as Gini trees and predict
    the same probabilities. MLlib's classifier, however, merges leaves that predict the same class, which loses
    most of the ranking information when positives are rare.
    """

    trees: int = 100
    depth: int = 8
    min_leaf_rows: int = 10
    seed: int = 0

    def fit(self, data: TrainingData) -> VotingForest:
        train_df = data.labelled.selectExpr(
            FEATURES_COL, f"{ident(data.label)} AS label"
        )
        if not data.width or train_df.isEmpty():
            return VotingForest(None)
        forest = RandomForestRegressor(
            numTrees=self.trees,
            maxDepth=self.depth,
            minInstancesPerNode=self.min_leaf_rows,
            featureSubsetStrategy="sqrt",
            seed=self.seed,
            predictionCol="score",
        )
        return VotingForest(forest.fit(train_df))


class _FlattenedForest(NamedTuple):
    """A forest stored as node-indexed arrays, so that tree traversal is vectorized over a batch of rows.

    A row moves to the left child (the next node) if its ``feature`` is <= ``threshold``, and otherwise to the right
    child, ``upper``. A leaf has a NaN threshold and is its own right child, so rows that reach it stay there.
    """

    roots: list[int]
    depth: int
    feature: np.ndarray
    threshold: np.ndarray
    probability: np.ndarray
    upper: np.ndarray

    @classmethod
    def of(cls, model: RandomForestRegressionModel) -> Self:
        """Parse the model's debug string, which lists nodes in pre-order with full-precision numbers."""
        matches = _NODE_PATTERN.finditer(model.toDebugString)
        nodes = []

        def parse_tree() -> tuple[int, int]:
            node_idx, (feature, threshold, probability) = (
                len(nodes),
                next(matches).groups(),
            )
            if probability:
                nodes.append([0, np.nan, float(probability), node_idx])
                return node_idx, 0
            nodes.append([int(feature), float(threshold), np.nan])
            (_, left_depth), (right_idx, right_depth) = parse_tree(), parse_tree()
            nodes[node_idx].append(right_idx)
            return node_idx, 1 + max(left_depth, right_depth)

        roots, depths = zip(
            *(parse_tree() for _ in range(model.getNumTrees)), strict=True
        )
        return cls(list(roots), max(depths), *map(np.array, zip(*nodes, strict=True)))

    def poll(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's mean tree probability and the number of trees that predict above 0.5."""
        flat_features = features.ravel()
        row_offsets = np.arange(len(features)) * features.shape[1]
        probability_sums = np.zeros(len(features))
        votes = np.zeros(len(features), np.int32)
        for root in self.roots:
            node_idx = np.full(len(features), root)
            for _ in range(self.depth):
                right_idx = self.upper[node_idx]
                node_idx = right_idx + (
                    flat_features[row_offsets + self.feature[node_idx]]
                    <= self.threshold[node_idx]
                ) * (node_idx + 1 - right_idx)
            probabilities = self.probability[node_idx]
            probability_sums += probabilities
            votes += probabilities > 0.5
        return probability_sums / len(self.roots), votes
