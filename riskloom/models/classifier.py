"""Shared classifier wrapper and the protocols for training and scoring."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Protocol, runtime_checkable

from pyspark.ml.classification import ProbabilisticClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from riskloom.functions.sql import literal
from riskloom.models.examples import TrainingData
from riskloom.operators.columns import with_columns

# MLlib params that disable every output column except the probability.
PROBABILITY_ONLY_PARAMS = {
    "probabilityCol": "_probability",
    "predictionCol": "",
    "rawPredictionCol": "",
}

DEFAULT_PROBABILITY = 0.5


@dataclass(frozen=True)
class Classifier:
    """A fitted MLlib model, or a constant probability if the training data did not contain both classes."""

    model: ProbabilisticClassificationModel | None = None
    constant: float | None = None

    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""
        if self.model is None:
            return with_columns(
                df,
                {
                    output_col: literal(
                        DEFAULT_PROBABILITY if self.constant is None else self.constant
                    )
                },
            )
        params = {
            self.model.getParam(param_name): value
            for param_name, value in PROBABILITY_ONLY_PARAMS.items()
        }
        scored_df = self.model.transform(df, params)
        return scored_df.withColumn(
            output_col, vector_to_array("_probability")[1]
        ).drop("_probability")


class Scorer(Protocol):
    def score(self, df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add a column with the positive-class probability predicted from ``features``."""


class Learner(Protocol):
    def fit(self, data: TrainingData) -> Scorer:
        """Fit a model on the labelled rows."""


@runtime_checkable
class FoldLearner(Protocol):
    def fit_folds(
        self, data: TrainingData, training_sets: Mapping[int, TrainingData]
    ) -> Sequence[Scorer]:
        """Fit one model per subset of ``data`` in ``training_sets``, more efficiently than fitting each separately."""
