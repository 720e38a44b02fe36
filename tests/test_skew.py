"""Tests for joins, ranking and group statistics under skew: one hot key holds a third of the rows and many keys are null."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from riskloom.operators import joins
from riskloom.operators.groups import (
    GroupStatistics,
    find_duplicate_rows,
    with_group_number,
    with_group_statistics,
)
from riskloom.operators.joins import LookupTable, find_hot_keys
from riskloom.operators.ranking import (
    deduplicate_by_key,
    build_ranked_lookup,
    top_n_per_group,
    with_row_index,
)
from tests.support import assert_close, to_pandas, physical_plan, setting, make_df

HOT_KEY = 7
STATISTICS = GroupStatistics(
    {"top": "max(value)", "oldest": "min_by(value, id)"}, {"kinds": "value"}
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(2)
    size = 3000
    ids = np.sort(
        np.concatenate([np.arange(size // 2), rng.integers(2**40, 2**62, size // 2)])
    )
    keys = pd.Series(rng.integers(0, 400, size), dtype="Int64").mask(
        rng.random(size) < 0.3
    )
    values = pd.Series(rng.integers(0, 50, size), dtype=float).mask(
        rng.random(size) < 0.2
    )
    return pd.DataFrame(
        {
            "id": ids,
            "key": keys.mask(rng.random(size) < 1 / 3, HOT_KEY),
            "value": values,
        }
    )


@pytest.fixture
def table(spark, rows):
    return make_df(spark, **rows.sample(frac=1, random_state=0))


@pytest.fixture(params=["small", "huge"])
def either_path(request):
    if request.param == "huge":
        request.getfixturevalue("as_if_huge")


def max_task_row_fraction(df, condition: str) -> float:
    pdf = to_pandas(
        df.selectExpr(
            "*", "spark_partition_id() AS task", f"({condition}) <=> true AS wanted"
        )
    )
    return pdf[pdf["wanted"]]["task"].value_counts(normalize=True).max()


def test_find_hot_keys_returns_only_skewed_keys(table, rows, as_if_huge):
    hot_keys = find_hot_keys(table, ["key"])
    assert {row["key"] for row in table.where(hot_keys.condition).collect()} == {
        HOT_KEY
    }
    assert hot_keys.rows == (rows["key"] == HOT_KEY).sum()
    assert find_hot_keys(table, ["id"]) is None


@pytest.mark.parametrize("position", [None, "place"])
def test_group_statistics_match_pandas(table, rows, either_path, position):
    result = to_pandas(
        with_group_statistics(
            table, ["key"], "id", STATISTICS | GroupStatistics(position=position)
        ),
        "id",
    )
    groups = rows.groupby("key")["value"]
    assert_close(result["top"], groups.transform("max"))
    assert_close(result["oldest"], groups.transform("first", skipna=False))
    assert_close(result["kinds"], groups.transform("nunique"))
    if position:
        assert_close(result["place"], groups.cumcount() + 1)


@pytest.mark.parametrize("position", [None, "place"])
def test_group_statistics_spread_hot_and_null_keys_across_partitions(
    table, as_if_huge, position
):
    result = with_group_statistics(
        table, ["key"], "id", STATISTICS | GroupStatistics(position=position)
    )
    assert max_task_row_fraction(result, f"key = {HOT_KEY}") < 0.35
    assert max_task_row_fraction(result, "key IS NULL") < 0.35


def test_hot_key_aggregates_are_joined_after_window_shuffle(table, as_if_huge):
    plan = physical_plan(with_group_statistics(table, ["key"], "id", STATISTICS))
    assert plan.index("BroadcastHashJoin") < plan.index("Window")


def test_lookup_join_preserves_each_row_exactly_once(spark, table, rows, either_path):
    keys = np.arange(300, dtype=np.int32)
    result = to_pandas(
        LookupTable.of(make_df(spark, key=keys, double=2 * keys)).attach(
            table, ["key"]
        ),
        "id",
    )
    assert list(result) == ["key", "value", "double"]
    assert_close(
        result["double"], (2 * rows["key"].astype(float)).where(lambda x: x < 600)
    )


def test_large_lookup_join_avoids_broadcast_and_spreads_hot_and_null_keys(
    spark, table, as_if_huge
):
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = LookupTable.of(
            make_df(spark, key=range(300), extra=range(300))
        ).attach(table, ["key"])
        assert "Broadcast" not in physical_plan(result)
        assert max_task_row_fraction(result, f"key = {HOT_KEY}") < 0.35
        assert max_task_row_fraction(result, "key IS NULL") < 0.35


def test_skew_join_spreads_identical_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr("id DIV 10000 AS key")
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", -1):
        result = joins.skew_join(
            duplicates_df, make_df(spark, key=range(300), extra=range(300)), ["key"]
        )
        assert max_task_row_fraction(result, "extra = 0") < 0.35


def test_lookup_with_few_wide_rows_exceeds_broadcast_threshold(spark, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 1000)
    assert LookupTable.of(make_df(spark, key=["x"])).small
    assert not LookupTable.of(make_df(spark, key=["x" * 2000])).small


def test_row_index_is_contiguous(table, rows, either_path):
    assert to_pandas(with_row_index(table, ["id"], "position"), "id")[
        "position"
    ].tolist() == list(range(len(rows)))


def test_groups_are_numbered_in_key_order(table, rows, either_path):
    assert_close(
        to_pandas(with_group_number(table, ["key"], "number"), "id")["number"],
        rows.groupby("key").ngroup(),
    )


def test_ranked_lookup_numbers_rows_from_zero_within_each_group(
    table, rows, either_path
):
    ranked_lookup = build_ranked_lookup(
        table.where("key IS NOT NULL"), "key", ["id"], "number"
    )
    assert_close(
        to_pandas(ranked_lookup.table, "id")["number"],
        rows.dropna(subset="key").groupby("key").cumcount(),
    )


def test_find_duplicate_rows_treats_null_keys_as_equal(table, rows, either_path):
    result = to_pandas(
        find_duplicate_rows(table, ["key", "value"], "id", "alike"), "id"
    )
    assert (
        result.index.tolist()
        == rows[rows.duplicated(["key", "value"], keep=False)]["id"].tolist()
    )


def test_deduplicate_and_top_n_apply_partial_limit_before_shuffle(table, rows):
    deduplicated_df = deduplicate_by_key(table, ["key"], ["id"])
    assert (
        to_pandas(deduplicated_df, "id").index.tolist()
        == rows.drop_duplicates("key")["id"].tolist()
    )
    for df in (deduplicated_df, top_n_per_group(table, ["key"], "id", 10)):
        assert "Partial" in physical_plan(df).split("Exchange")[-1]
    assert (
        top_n_per_group(table, ["key"], "id", 10).agg(F.max("place")).first()[0] == 10
    )
