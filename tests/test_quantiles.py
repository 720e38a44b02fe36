import sys

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.operators import quantiles
from riskloom.operators.profile import estimate_quantiles, summarize
from riskloom.operators.quantiles import (
    column_quantiles,
    group_quantiles,
    values_at_ranks,
)
from riskloom.queries.cleaning import column_quantiles_approx
from tests.support import assert_close, to_pandas, load, make_df

PROBABILITIES = [0, 0.001, 0.25, 0.5, 0.75, 0.999, 1]


@pytest.mark.parametrize("countable_rows", [quantiles.COUNTABLE_ROWS, 5])
def test_column_quantiles_are_exact_for_any_distribution(
    spark, monkeypatch, countable_rows
):
    monkeypatch.setattr(quantiles, "COUNTABLE_ROWS", countable_rows)
    monkeypatch.setattr(quantiles, "BUCKETS_PER_ZOOM", 32)
    rng = np.random.default_rng(3)
    size = 5000
    pdf = pd.DataFrame(
        {
            "normal": rng.normal(size=size),
            "far_from_zero": 1e12 + rng.random(size),
            "all_magnitudes": rng.choice([-1, 1], size)
            * 10.0 ** rng.uniform(-300, 300, size),
            "adjacent_doubles": 1 + rng.integers(0, 3, size) * sys.float_info.epsilon,
            "mostly_zero": (rng.random(size) < 0.01) * 1.0,
            "gaps": np.where(
                rng.random(size) < 0.5,
                rng.choice([np.nan, np.inf], size),
                rng.random(size),
            ),
        }
    )
    result = column_quantiles(
        make_df(spark, **pdf, nothing=np.full(size, np.nan)),
        [*pdf, "nothing"],
        PROBABILITIES,
    )
    assert set(result) == set(pdf)
    for name, values in pdf.items():
        np.testing.assert_allclose(
            result[name],
            np.quantile(values[np.isfinite(values)], PROBABILITIES),
            rtol=1e-12,
        )


@settings(max_examples=6, deadline=None, database=None, derandomize=True)
@given(values=st.lists(st.integers(-(2**63), 2**63 - 1), min_size=1, max_size=30))
def test_values_at_ranks_is_exact_for_64_bit_integers(spark, values):
    all_values = values + [2**62 + offset for offset in range(9)]
    df = make_df(spark, series=[1] * len(all_values), value=all_values)
    ranks = {f"rank_{rank}": str(rank) for rank in range(len(all_values) + 1)}
    assert list(values_at_ranks(df, ["series"], "value", ranks).first())[2:] == [
        *sorted(all_values),
        None,
    ]


def test_group_quantiles_handle_too_many_groups_to_broadcast(spark, as_if_huge):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame(
        {"key": rng.zipf(1.5, 2000) % 200, "value": rng.normal(size=2000)}
    )
    medians = to_pandas(
        group_quantiles(make_df(spark, **pdf), ["key"], "value", {"median": 0.5}), "key"
    )
    assert_close(medians["median"], pdf.groupby("key")["value"].median())


def test_interpolation_does_not_overflow(spark):
    df = make_df(spark, x=[-sys.float_info.max, sys.float_info.max])
    assert column_quantiles(df, ["x"], [0.5, 0.75]) == {
        "x": (0, pytest.approx(sys.float_info.max / 2))
    }


def test_moments_are_numerically_stable_with_large_offsets_and_magnitudes(spark):
    values = np.random.default_rng(5).integers(0, 8, 20_000) / 8
    df = make_df(
        spark,
        shifted=1e13 + values,
        huge=1e308 * values,
        constant=np.full(len(values), 0.1),
    )
    stats = summarize(df, df.columns)
    assert stats["shifted"].mean == 1e13 + values.mean()
    assert_close(
        [stats["shifted"].std, stats["huge"].std], [values.std(), 1e308 * values.std()]
    )
    assert (stats["constant"].mean, stats["constant"].variance) == (0.1, 0)


def test_approximate_quantiles_stay_within_rank_error_bound(spark, medium_dir):
    applications = load(medium_dir, "loan_applications")
    estimates = to_pandas(column_quantiles_approx(spark, medium_dir))
    assert len(estimates) == 5 * 37
    for name, per_mille, count, estimate in estimates.itertuples(index=False):
        values = np.sort(applications[name].dropna())
        rank_bounds = (
            np.floor((per_mille - 0.5) / 1000 * count),
            np.ceil((per_mille + 0.5) / 1000 * count) + 1,
        )
        low, high = values[np.clip(rank_bounds, 1, count).astype(int) - 1]
        assert count == len(values) and low <= estimate <= high
    assert estimates.groupby("column_name")["estimate"].is_monotonic_increasing.all()


def test_quantile_estimate_is_null_for_column_without_finite_values(spark):
    estimates_df = estimate_quantiles(make_df(spark, x=[np.nan, np.inf]), ["x"], [500])
    assert list(map(tuple, estimates_df.collect())) == [("x", 500, 0, None)]
