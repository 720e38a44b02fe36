"""Tests for metrics over full distributions (k-NN mutual information, drift) and the running totals they rely on."""

import numpy as np
import pytest

from riskloom.operators import neighbor_information as estimator
from riskloom.operators.drift import drift
from riskloom.operators.ranking import with_running_totals
from tests.support import assert_close, column, to_pandas, physical_plan, make_df


def brute_force_mutual_information(values: np.ndarray, labels: np.ndarray) -> float:
    values = np.where(np.isfinite(values), values, -999)
    digamma = np.concatenate([[np.nan, 0], np.cumsum(1 / np.arange(1, len(values)))])
    terms = []
    for value, label in zip(values, labels, strict=True):
        with np.errstate(over="ignore"):
            distances = np.abs(values - value)
        same_class = np.sort(distances[labels == label])
        radius = same_class[:4][-1]
        terms.append(
            digamma[(same_class <= radius).sum() - 1]
            - digamma[len(same_class)]
            - digamma[(distances <= radius).sum() - 1]
        )
    return max(digamma[len(values)] + np.mean(terms), 0)


@pytest.mark.parametrize("n_positives", [2, 90])
def test_knn_mutual_information_matches_brute_force_across_blocks(
    spark, monkeypatch, as_if_huge, n_positives
):
    monkeypatch.setattr(estimator, "BLOCK_POINTS", 5)
    rng = np.random.default_rng(8)
    labels = (np.arange(300) < n_positives).astype(np.int32)
    signal = rng.normal(size=300) + 3 * labels
    features = {
        "telling": signal,
        "tenths": signal.round(1),
        "hot": np.where(np.arange(300) % 3 == 2, 0, signal),
        "gaps": np.where(signal < 0, np.nan, signal),
        "all_scales": np.sign(signal) * 10 ** (signal * 40).clip(-300, 300),
        "overflowing": np.where(signal > 2, 1.7e308, -1.7e308),
        "constant": np.zeros(300),
    }
    scores_df = estimator.knn_mutual_information(
        make_df(spark, y=labels, **features), list(features), "y"
    )
    assert "SinglePartition" not in physical_plan(scores_df)
    expected = [
        brute_force_mutual_information(values, labels) for values in features.values()
    ]
    assert (
        column(scores_df, "score", "column_no") == pytest.approx(expected, abs=1e-10)
        and expected[0] > 0
    )


def test_running_totals_accumulate_across_range_partitions(spark, as_if_huge):
    df = spark.range(500).selectExpr("id * 37 % 500 AS id")
    assert_close(
        column(with_running_totals(df, ["id"], {"total": "id"}), "total"),
        np.arange(500).cumsum(),
    )


def test_drift_detects_distribution_shift_and_skips_empty_batches(spark):
    baseline_df = spark.range(100).selectExpr(
        "double(id) AS x", "string(id % 2) AS kind"
    )
    batches = {
        "copy": baseline_df,
        "shifted": baseline_df.selectExpr(
            "x + 30 AS x", "IF(x < 50, kind, 'new') AS kind"
        ),
        "blank": baseline_df.selectExpr("double(NULL) AS x", "kind"),
        "empty": baseline_df.where("false"),
    }
    report = to_pandas(
        drift(baseline_df, batches, ["x", "kind"]), ["column_name", "batch_name"]
    )
    assert report.loc["x"].index.tolist() == ["blank", "copy", "shifted"]
    assert_close(
        report.loc["x", ["batch_null_share", "max_cdf_gap"]],
        [[1, np.nan], [0, 0], [0, 0.3]],
    )
    p = np.array([50.5, 50.5, 0.5]) / 101.5
    q = np.array([25.5, 25.5, 50.5]) / 101.5
    assert_close(
        report.loc["kind", "stability_index"], [0, 0, ((q - p) * np.log(q / p)).sum()]
    )
    assert report.loc["kind", "max_cdf_gap"].isna().all()
