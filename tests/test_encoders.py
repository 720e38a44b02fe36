import math

import numpy as np
import pandas as pd
import pytest
from riskloom.credit.schema import ID_COL
from riskloom.operators.categories import FirstSeenEncoder, LabelEncoder, OneHotEncoder
from riskloom.operators.columns import with_columns
from riskloom.queries import applicants
from riskloom.sources.tables import read_table, save_table
from tests.support import (
    reference_applicant_ids,
    assert_balanced_folds,
    assert_close,
    column,
    to_pandas,
    load,
    make_df,
)


def refit(train: pd.DataFrame, levels: pd.Series) -> dict[str, np.ndarray]:
    """Return the target, smoothed-mean and WoE encodings of ``levels``, fitted from scratch on ``train``."""
    groups = train.groupby(train[levels.name].fillna("Unknown"))["target"]
    n, n_pos = (
        levels.fillna("Unknown").map(counts).fillna(0)
        for counts in (groups.count(), groups.sum())
    )
    prior = train["target"].mean()
    positives = train["target"].sum()
    negatives = (train["target"] == 0).sum()
    weight = 1 / (1 + np.exp(-(n - 20) / 10))
    return {
        "target_encoded": np.where(
            n == 0, prior, weight * n_pos / n + (1 - weight) * prior
        ),
        "smoothed_mean": np.where(n < 2, prior, (n_pos + prior) / (n + 1)),
        "woe": np.where(
            n < 2,
            0,
            np.log((n_pos + 1) / (positives + 2))
            - np.log((n - n_pos + 1) / (negatives + 2)),
        ),
    }


def test_applicant_target_mean_uses_only_out_of_fold_rows(
    spark, awkward_dir, as_if_huge
):
    result = to_pandas(applicants.applicant_target_mean_oof(spark, awkward_dir), ID_COL)
    applicant_ids = reference_applicant_ids(
        load(awkward_dir, "loan_applications").set_index(ID_COL).sort_index()
    )
    assert_balanced_folds(result)
    for fold, fold_rows in result.groupby("fold", dropna=False):
        oof_targets = (
            result["target"].where(result["fold"] != fold).groupby(applicant_ids)
        )
        count = oof_targets.transform("count").fillna(0)[fold_rows.index]
        assert_close(fold_rows["n_seen"], count)
        assert_close(
            fold_rows["user_target_mean"],
            oof_targets.transform("mean")[fold_rows.index].where(count >= 2),
        )


def test_label_encoder_orders_levels_by_code_point(spark):
    df = make_df(
        spark, id=range(7), kind=["b", "", None, "Unknown", "\U0001f600", "～", "B"]
    )
    assert column(LabelEncoder.fit(df, ["kind"]).transform(df), "kind_label") == [
        3,
        0,
        2,
        2,
        5,
        4,
        1,
    ]


def test_first_seen_encoder_assigns_codes_by_order_column(spark):
    df = make_df(spark, id=[5, 4, 3, 2, 1], rating=[3, 2, None, 1, 2])
    assert column(
        FirstSeenEncoder.fit(df, "rating", "id").transform(df, "code"), "code"
    ) == [0, 1, -1, 0, 2]


def test_one_hot_encoder_separates_levels_differing_only_in_case_or_punctuation(
    spark, tmp_path
):
    levels = [
        "Shop",
        "shop",
        "shop ",
        "sh.op",
        "sh`op",
        "",
        "工房",
        "x" * 999,
        "x" * 1000,
        "taken",
        None,
    ]
    df = make_df(
        spark, id=range(len(levels)), kind=levels, kind_taken=range(len(levels))
    )
    encoder = OneHotEncoder.fit(df, ["kind"])
    encoded = to_pandas(save_table(encoder.transform(df), str(tmp_path)).rows, "id")
    assert list(encoded) == ["kind_taken", *encoder.columns]
    assert (encoded[encoder.columns].sum(axis=0) == 1).all() and (
        encoded[encoder.columns].sum(axis=1) == 1
    ).all()
    assert "kind" in encoder.transform(df, keep_original=True).columns


def test_one_hot_encoder_raises_when_cardinality_exceeds_limit(spark):
    with pytest.raises(ValueError, match="too many"):
        OneHotEncoder.fit(make_df(spark, kind=list("abc")), ["kind"], limit=2)
