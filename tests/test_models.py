import random
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pytest
from riskloom.models.examples import TrainingData
from riskloom.models.forest import BaggedForest
from riskloom.models.stopping import best_length, split_train_validation
from riskloom.operators.columns import with_columns
from tests.support import assert_close, to_pandas, physical_plan, make_df


@pytest.fixture(scope="module")
def examples(spark) -> TrainingData:
    rng = np.random.default_rng(14)
    signal, noise = rng.normal(size=(2, 900))
    pdf = pd.DataFrame({"id": range(900), "signal": signal, "noise": noise})
    pdf["y"] = pd.Series(signal + rng.normal(0, 0.7, 900) > 0.6, dtype="Int32").where(
        pdf["id"] < 800
    )
    pdf["fold"] = (pdf["id"] % 2 + 1).astype("Int32").where(pdf["y"].notna())
    return TrainingData.of(
        make_df(spark, **pdf),
        "id",
        "y",
        ["signal", "noise"],
        keep=["fold", "signal", "noise"],
    )


@dataclass(frozen=True)
class Blend:
    """Stub estimator with predictable quality: AUC decreases as ``noise`` increases."""

    noise: float

    def fit(self, examples: TrainingData) -> "Blend":
        return self

    def score(self, df, name="score"):
        return with_columns(df, {name: f"signal + {self.noise} * noise"})


def test_early_stopping_respects_patience_and_returns_best_iteration():
    losses = [1.0, 0.9, 0.95, 0.91, 0.8, 0.7999, 0.85, 0.9, 0.1]
    assert [
        best_length(losses, patience, tolerance=1e-3) for patience in (1, 2, 3, 4)
    ] == [2, 2, 5, 9]


@pytest.mark.parametrize(("n_rows", "n_watched"), [(2, 1), (800, 160)])
def test_validation_split_size_is_exact_even_for_two_rows(examples, n_rows, n_watched):
    train_df, validation_df = split_train_validation(
        examples.where(f"id < {n_rows}").for_mllib, one_in=5
    )
    assert (train_df.count(), validation_df.count()) == (n_rows - n_watched, n_watched)


def test_forest_scores_and_votes_match_per_tree_predictions(examples):
    forest = BaggedForest(trees=6, depth=5).fit(examples)
    result = to_pandas(forest.score(examples.rows).drop("features"), "id")
    tree_predictions = pd.concat(
        [
            to_pandas(
                tree.setPredictionCol("p")
                .setLeafCol("")
                .transform(examples.rows)
                .select("id", "p"),
                "id",
            )
            for tree in forest.model.trees
        ],
        axis=1,
    )
    assert_close(result["score"], tree_predictions.mean(axis=1))
    assert_close(result["n_votes"], (tree_predictions > 0.5).sum(axis=1))
    assert_close(result["predicted"], result["n_votes"] > 3)
    assert result["n_votes"].nunique() == 7


@pytest.mark.parametrize("depth", [0, 6])
def test_forest_scores_in_single_pass_and_matches_mllib_exactly(examples, depth):
    forest = BaggedForest(trees=5, depth=depth).fit(examples)
    scored_df = forest.score(examples.rows)
    mllib_df = forest.model.transform(examples.rows)
    actual, expected = (
        to_pandas(df.select("id", "score"), "id") for df in (scored_df, mllib_df)
    )
    assert actual.equals(expected) and physical_plan(scored_df).count("poll(") == 1
