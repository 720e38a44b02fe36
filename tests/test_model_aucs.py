"""Tests for exact per-model AUC, which packs scores into arrays for the shuffle."""

import numpy as np
import pytest

from riskloom.operators import auc
from tests.support import pairwise_auc


@pytest.mark.parametrize("range_rows", [auc.RANGE_ROWS, 150])
def test_auc_by_model_matches_pairwise_reference_for_any_range_size(
    spark, monkeypatch, range_rows
):
    rng = np.random.default_rng(4)
    labels = rng.integers(0, 2, 900)
    base_scores = labels + rng.normal(size=900)
    model_scores = [
        base_scores,
        base_scores.round(),
        np.zeros(900),
        np.where(base_scores > 1, np.nan, base_scores),
    ]

    def score_batch(batch):
        ids = batch["id"].to_numpy()
        return [
            *((scores[ids], labels[ids]) for scores in model_scores),
            (base_scores[ids], 0 * ids),
            (base_scores[:0], labels[:0]),
        ]

    monkeypatch.setattr(auc, "RANGE_ROWS", range_rows)
    result = auc.exact_auc_by_model(spark.range(0, 900, 1, 3), 900, score_batch)
    assert result == dict(
        enumerate([*(pairwise_auc(labels, scores) for scores in model_scores), None])
    )
