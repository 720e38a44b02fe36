import re

import numpy as np
import pandas as pd
import pytest

from riskloom.credit.diagnostics import get_highest_risk_applications
from riskloom.operators.auc import approximate_auc, exact_auc, overall_auc
from riskloom.operators.running_median import with_running_median
from riskloom.queries import evaluation
from tests.sample_tables import SINGLE_APPLICANT_VALUES
from tests.support import assert_close, to_pandas, pairwise_auc, make_df


@pytest.fixture(scope="module")
def runs() -> pd.DataFrame:
    rng = np.random.default_rng(12)
    labels = rng.integers(0, 2, 1500)
    scores = (rng.random(1500) + 0.3 * labels) / 1.3
    scores_by_run = {
        "spread": scores,
        "tied": scores.round(1),
        "packed": 0.5 + scores * 1e-9,
        "constant": 0.5,
    }
    run_pdfs = [
        pd.DataFrame({"run": run, "label": labels, "score": values})
        for run, values in scores_by_run.items()
    ]
    return pd.concat(
        [*run_pdfs, pd.DataFrame({"run": "one class", "label": 1, "score": scores})]
    )


@pytest.mark.parametrize(
    ("measure", "tolerance"), [(exact_auc, 1e-12), (approximate_auc, 0.001)]
)
def test_auc_matches_pairwise_reference(spark, runs, as_if_huge, measure, tolerance):
    result = to_pandas(
        measure(make_df(spark, **runs), ["run"], "score", "label"), "run"
    )
    for run, group in runs.groupby("run"):
        expected_auc = (
            np.nan
            if run == "one class"
            else pairwise_auc(group["label"], group["score"])
        )
        np.testing.assert_allclose(
            result.loc[run],
            [len(group), group["label"].sum(), expected_auc],
            rtol=0,
            atol=tolerance,
        )


def test_auc_counts_ties_as_half_and_ignores_missing_scores_and_labels(spark):
    df = make_df(
        spark,
        label=[0, 0, 1, 1, None, 0, 0],
        score=[0.1, 0.5, 0.5, 0.9, 0.0, None, np.nan],
    )
    assert overall_auc(df, "score", "label") == 0.875
    assert overall_auc(df.limit(0), "score", "label") is None


def test_approximate_auc_matches_exact_report(spark, awkward_dir):
    exact = to_pandas(
        evaluation.auc_report(spark, awkward_dir).where("auc_kind = 'pooled'"),
        "run_name",
    )
    approx = to_pandas(evaluation.auc_approx(spark, awkward_dir), "run_name")
    np.testing.assert_allclose(approx, exact[list(approx)], rtol=0, atol=0.001)


def test_running_median_is_exact_for_long_series(spark, as_if_huge):
    rng = np.random.default_rng(13)
    steps = np.arange(150.0)
    series_by_name = {
        "noise": rng.normal(size=150),
        "rising": steps,
        "falling": -steps,
        "swinging": steps * (-1) ** (steps // 20),
        "tied": rng.integers(0, 3, 150) * 1.0,
        "gappy": np.where(
            (steps < 30) | (rng.random(150) < 0.6), np.nan, rng.random(150)
        ),
        "short": steps[:5],
    }
    pdf = pd.concat(
        pd.DataFrame({"series": name, "step": range(len(values)), "value": values})
        for name, values in series_by_name.items()
    )
    result = to_pandas(
        with_running_median(make_df(spark, **pdf), ["series"], "step", "value"),
        ["series", "step"],
    )
    for name, values in series_by_name.items():
        preceding_window = pd.Series(values).shift().expanding(min_periods=0)
        assert_close(result.loc[name, "n_before"], preceding_window.count())
        assert_close(result.loc[name, "median_before"], preceding_window.median())


def test_highest_risk_applications_have_lowest_external_scores(spark):
    scores = [0.1, 0.9, 0.8, None, 0.2, 0.2]
    df = make_df(
        spark,
        sk_id_curr=range(6),
        target=[1, 0, None, None, None, None],
        organization_type=["Bank"] * 6,
        **{f"ext_source_{i}": scores for i in (1, 2, 3)},
        **{
            name: [value] * 5 + [None]
            for name, value in SINGLE_APPLICANT_VALUES.items()
        },
    )
    expected = [[4, 0.4, 5, 1], [5, 0.4, np.nan, 1], [3, 0.25, 5, 1]]
    assert_close(
        to_pandas(get_highest_risk_applications(df, count=3), "place"), expected
    )
