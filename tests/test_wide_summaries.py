"""Test that matrix-based summary statistics for wide tables match the standard aggregation."""

from dataclasses import astuple

import numpy as np
import pytest

from riskloom.operators import profile
from tests.support import assert_close, make_df


@pytest.mark.parametrize("condition", ["true", "false"])
def test_summarize_wide_matches_standard_aggregation(spark, monkeypatch, condition):
    noise = np.random.default_rng(2).normal(size=300)
    columns = {
        "plain": noise,
        "far": 1e12 + noise,
        "huge": 1e307 * noise,
        "flag": noise > 0,
        "flat": np.full(300, 0.1),
    }
    columns |= {
        "empty": np.full(300, np.nan),
        "gappy": [None, np.inf, -np.inf, 1.0, 4.0] * 60,
    }
    df = (
        make_df(spark, **columns, once=[2.5] + [None] * 299)
        .repartition(3)
        .where(condition)
    )
    monkeypatch.setattr(profile, "_MATRIX_VALUES", 100)
    actual = profile.summarize_wide(df, df.columns)
    for name, expected in profile.summarize(df, df.columns).items():
        assert_close(astuple(actual[name]), astuple(expected))
