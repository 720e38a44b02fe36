import math

import numpy as np
import pyarrow as pa
import pytest

from riskloom.operators.splits import holdout, stratified_folds
from riskloom.queries import evaluation
from tests.support import assert_balanced_folds, to_pandas, load, physical_plan, make_df


def make_labelled_df(spark, size: int):
    labels = [(1, 0, 0, None, 0, 0, 0)[i % 7] for i in range(size)]
    return make_df(
        spark, id=np.arange(size) * 3 + 2**40, target=pa.array(labels, pa.int32())
    )


def assign_folds(df, n_folds=5, seed=69):
    return to_pandas(
        stratified_folds(df, "id", "target", n_folds, seed).assign(df), "id"
    )


@pytest.mark.parametrize(("size", "count"), [(0, 5), (3, 5), (1003, 5), (1003, 10)])
def test_folds_are_balanced_within_each_class(spark, size, count):
    assert_balanced_folds(assign_folds(make_labelled_df(spark, size), count), count)


def test_folds_depend_only_on_seed_and_labelled_ids(spark):
    df = make_labelled_df(spark, 2000)
    folds = assign_folds(df).dropna()["fold"]
    assert assign_folds(df.dropna().repartition(5))["fold"].tolist() == folds.tolist()
    assert 0.15 < (assign_folds(df, seed=70).dropna()["fold"] == folds).mean() < 0.25
    assert abs(np.corrcoef(folds.index, folds)[0, 1]) < 0.1


def test_fold_assignment_does_not_shuffle(spark, small_dir):
    result = evaluation.stratified_folds(spark, small_dir)
    assert "Exchange" not in physical_plan(result)
    assert_balanced_folds(to_pandas(result))


@pytest.mark.parametrize("size", [0, 1, 6, 7, 700])
def test_holdout_is_one_fifth_of_labelled_rows_rounded_up(spark, size):
    df = make_labelled_df(spark, size)
    held_out = to_pandas(df.where(holdout(df, "id", "target", seed=42)))
    assert (
        len(held_out) == math.ceil(df.dropna().count() / 5)
        and held_out["target"].notna().all()
    )


def test_holdout_is_independent_of_folds_with_same_seed(spark):
    df = make_labelled_df(spark, 2000)
    folds_df = stratified_folds(df, "id", "target", 5, seed=42).assign(df)
    assert (
        to_pandas(folds_df.where(holdout(df, "id", "target", seed=42)))["fold"]
        .value_counts(normalize=True)
        .max()
        < 0.3
    )


def test_holdout_split_includes_every_labelled_application(spark, small_dir):
    n_labelled = load(small_dir, "loan_applications")["target"].count()
    split_sizes = to_pandas(evaluation.holdout_split(spark, small_dir))[
        "split_name"
    ].value_counts()
    assert split_sizes.to_dict() == {
        "valid": math.ceil(n_labelled / 5),
        "train": n_labelled - math.ceil(n_labelled / 5),
    }
