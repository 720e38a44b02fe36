import math

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from riskloom.credit.schema import CATEGORICAL_COLS, ID_COL
from riskloom.operators import category_imputation, imputation, outliers
from riskloom.operators.category_imputation import impute_categories
from riskloom.queries import cleaning
from tests.support import assert_close, column, to_pandas, load, physical_plan, make_df


def test_replaces_only_values_strictly_beyond_three_stddevs_with_median(spark):
    df = make_df(
        spark, id=range(11), beyond=[0] * 10 + [10], on_the_edge=[0] * 9 + [10, None]
    )
    result = outliers.replace_outliers_with_median(df, ["beyond", "on_the_edge"])
    assert column(result, "beyond") == [0] * 11
    assert column(result, "on_the_edge") == [0] * 9 + [10, None]


def test_iqr_clipping_zeroes_rare_flag_unless_zero_range_is_skipped(spark):
    df = make_df(
        spark, id=range(5), amount=[1, 2, 3, 10, math.inf], flag=[0, 0, 0, 0, 1]
    )
    clipped_df = outliers.clip_to_iqr_bounds(df, ["amount", "flag"])
    assert column(clipped_df, "amount") == [1, 2, 3, 9.25, None]
    assert column(clipped_df, "flag") == [0] * 5
    assert column(
        outliers.clip_to_iqr_bounds(df, ["flag"], spare_zero_range=True), "flag"
    ) == [0, 0, 0, 0, 1]


def test_standardize_is_numerically_stable_with_large_offset(spark):
    df = make_df(
        spark,
        id=range(4),
        x=[1e14 + 1, 1e14 + 2, 1e14 + 3, None],
        constant=[0.1, 0.1, 0.1, math.nan],
    )
    result = to_pandas(outliers.standardize(df, ["x", "constant"]), "id")
    assert_close(result["x"], [-math.sqrt(1.5), 0, math.sqrt(1.5), math.nan])
    assert_close(result["constant"], [0, 0, 0, math.nan])


def test_clips_only_columns_near_overflow(spark):
    plain = np.arange(2001.0)
    extreme = np.append(plain[:-1], 1.79e308)
    df = make_df(spark, id=plain, plain=plain, extreme=extreme)
    result = to_pandas(outliers.clip_extreme_columns(df, ["plain", "extreme"]), "id")
    assert_close(result["plain"], plain)
    assert_close(result["extreme"], plain.clip(2, 1998))


def test_all_null_batch_falls_back_to_global_statistic(spark):
    df = make_df(
        spark,
        id=[1, 2, 30, 40, 500, 600, 7000],
        x=[1, None, 3, 10, math.nan, 20, None],
        kind=["b", "a", None, "c", "c", None, None],
    )
    assert column(imputation.impute_batch_mean(df, ["x"], "id", 3), "x") == [
        1,
        2,
        3,
        10,
        15,
        20,
        8.5,
    ]
    assert column(imputation.impute_batch_mode(df, ["kind"], "id", 3), "kind") == list(
        "baacccc"
    )


def test_batch_imputation_shuffles_once(spark):
    df = make_df(spark, id=range(100), x=[None, 1.0] * 50)
    imputed_df = imputation.fill_from_batch(
        imputation.with_batch_number(df, "id", 7), means=["x"]
    )
    assert physical_plan(imputed_df).count("Exchange") == 1
    assert column(imputed_df, "batch_no") == [i // 7 for i in range(100)]


@pytest.mark.parametrize("n_levels", [100, 500])
def test_imputation_recovers_high_cardinality_one_to_one_mapping(spark, n_levels):
    rng = np.random.default_rng(7)
    size = 12 * n_levels
    trade_ids = rng.integers(0, n_levels, size)
    expected = pd.DataFrame(
        {
            "trade": [f"trade {n}" for n in trade_ids],
            "tool": [f"tool {n}" for n in trade_ids],
        }
    )
    is_masked = rng.random(size) < 0.2
    noise_cols = {
        "noise": rng.choice(list("abc"), size),
        "nothing": pa.nulls(size, pa.string()),
    }
    df = make_df(
        spark,
        id=expected.index,
        trade=expected["trade"],
        tool=expected["tool"].mask(is_masked),
        **noise_cols,
    )
    imputed = to_pandas(impute_categories(df, df.columns[1:]), "id")
    assert (
        imputed["nothing"].isna().all()
        and imputed["tool"][~is_masked].tolist()
        == expected["tool"][~is_masked].tolist()
    )
    assert (imputed["tool"] == expected["tool"])[is_masked].mean() > 0.98


def test_candidates_scale_linearly_with_cardinality_and_preserve_total_weight(spark):
    def count_candidates(n_levels: int) -> int:
        array_expr = f"array(string(id % {n_levels}), string(id % {n_levels} * 7), string(id div {n_levels}))"
        exprs = (
            "id AS combination",
            "1 + id % 5 AS rows",
            f"{array_expr} AS observed",
            f"{array_expr} AS filled",
        )
        df = spark.range(3 * n_levels).selectExpr(*exprs)
        candidates = to_pandas(
            category_imputation._build_candidates(df, [0], 3, min_share=1 / 32).drop(
                "features"
            )
        )
        by_combination = candidates.groupby("combination")
        row_counts = 1 + np.arange(3 * n_levels) % 5
        assert (by_combination["weight"].sum() == row_counts * n_levels).all() and (
            by_combination["label"].sum() == 1
        ).all()
        return len(candidates)

    assert count_candidates(800) <= 4.1 * count_candidates(200)


@pytest.mark.training
def test_applicants_without_an_employer_are_imputed_as_retired(spark, medium_dir):
    observed = (
        load(medium_dir, "loan_applications")
        .set_index(ID_COL)
        .sort_index()[list(CATEGORICAL_COLS)]
    )
    imputed = to_pandas(
        cleaning.impute_iterative_categorical(spark, medium_dir), ID_COL
    )
    assert_close(imputed.pop("n_imputed"), observed.isna().sum(axis=1))
    assert ((imputed == observed) | observed.isna()).all(axis=None)
    assert all(
        imputed[name].isin(observed[name].dropna()).all() for name in CATEGORICAL_COLS
    )
    missing_mask = (observed["organization_type"] == "No employer") & observed[
        "name_income_type"
    ].isna()
    assert (imputed["name_income_type"][missing_mask] == "Retired").mean() > 0.9
