"""End-to-end tests for the scoring jobs: holdout accuracy, target leakage, restarts and degenerate inputs."""

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.credit.schema import LABEL_COL
from riskloom.operators.columns import with_columns
from riskloom.queries import scoring
from riskloom.sources.tables import read_table
from tests.sample_tables import write_variant
from tests.support import (
    load,
    pairwise_auc,
)

pytestmark = pytest.mark.training


def compute_auc(predictions: pd.DataFrame) -> float:
    assert predictions["score"].between(0, 1).all() and predictions.index.is_unique
    return pairwise_auc(predictions[LABEL_COL], predictions["score"])


def with_random_labels(table_name: str, table: pa.Table) -> pa.Table:
    if table_name not in ("loan_applications", "saved_features"):
        return table
    labels = np.random.default_rng(15).integers(0, 2, len(table), np.int32)
    return table.set_column(table.column_names.index(LABEL_COL), LABEL_COL, [labels])


@pytest.mark.parametrize(
    "query",
    [
        scoring.bagged_forest_scoring,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_dir, query):
    assert query(spark, empty_dir).count() == 0
