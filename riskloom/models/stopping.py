"""Early stopping based on the loss on a held-out validation set."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Generic, TypeVar

from pyspark.sql import DataFrame

from riskloom.models.classifier import Scorer
from riskloom.operators.ranking import ROW_IN_PARTITION

Step = TypeVar("Step")


@dataclass(frozen=True)
class EarlyStoppingResult(Generic[Step]):
    """The training ``log`` of all rounds or epochs, and the classifier after the first ``best_length`` of them."""

    classifier: Scorer
    log: Sequence[Step]
    best_length: int

    @property
    def best(self) -> Step:
        return self.log[self.best_length - 1]


def split_train_validation(df: DataFrame, one_in: int) -> tuple[DataFrame, DataFrame]:
    """Split checkpointed data into (train, validation), holding out the first of every ``one_in`` rows per partition.

    Unlike random sampling, systematic sampling gives an exact ratio, so two rows suffice for both sets to be non-empty.
    """
    flagged_df = df.selectExpr("*", f"{ROW_IN_PARTITION} % {one_in} = 0 AS _watched")
    return flagged_df.where("NOT _watched").drop("_watched"), flagged_df.where(
        "_watched"
    ).drop("_watched")


def best_length(losses: Sequence[float], patience: int, tolerance: float) -> int:
    """Return the step count up to the last improvement, stopping after ``patience`` consecutive steps without one.

    A step is an improvement if it reduces the loss of the best step so far by more than the relative ``tolerance``.
    """
    best_step = 0
    for step, loss in enumerate(losses):
        if step <= best_step + patience and loss < losses[best_step] * (1 - tolerance):
            best_step = step
    return best_step + 1
