"""Tests for staged boosting: parity with plain Newton boosting, resuming without refitting, and progress tracking."""

import numpy as np
import pandas as pd
import pytest
from riskloom.models.examples import TrainingData, repartition_and_checkpoint
from riskloom.operators import partial_sums
from riskloom.runtime import map_in_pools
from tests.support import make_df

FEATURE_NAMES = ["rare", "strong", "weak"]


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng = np.random.default_rng(5)
    table = pd.DataFrame(
        {"id": range(900), "rare": np.arange(900) < 9, "fold": np.arange(900) % 3 + 1}
    )
    table["strong"], table["weak"] = rng.integers(0, 20, (2, 900)) / 7
    return table.assign(
        y=(table["strong"] + table["weak"] / 2 + rng.normal(0, 1, 900) > 3).astype(
            "int32"
        )
    )


@pytest.fixture(scope="module")
def examples(spark, rows) -> TrainingData:
    return TrainingData.of(
        make_df(spark, **rows),
        "id",
        "y",
        FEATURE_NAMES,
        keep=["fold"],
        sizing=lambda n_rows, width: 2,
    )


def probabilities(margins: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-margins))


def brute_force_leaves(
    values: np.ndarray, residuals, hessians, node_mask: np.ndarray, depth: int
) -> list[np.ndarray]:
    splits = [
        (node_mask & (column <= threshold), node_mask & (column > threshold))
        for column in values.T
        for threshold in np.unique(column)
    ]
    splits = [split for split in splits if depth and min(map(np.sum, split)) >= 40]
    if not splits:
        return [node_mask]
    best_split = max(
        splits,
        key=lambda split: sum(
            residuals[child_mask].sum() ** 2 / hessians[child_mask].sum()
            for child_mask in split
        ),
    )
    return [
        leaf
        for child_mask in best_split
        for leaf in brute_force_leaves(
            values, residuals, hessians, child_mask, depth - 1
        )
    ]


def get_leaf_masks(tree, values: np.ndarray, node_mask: np.ndarray) -> list[np.ndarray]:
    if not isinstance(tree, list):
        return [node_mask]
    is_left = values[:, tree[0]] <= tree[1]
    return get_leaf_masks(tree[2], values, node_mask & is_left) + get_leaf_masks(
        tree[3], values, node_mask & ~is_left
    )


def test_join_preserves_requested_single_partition(spark):
    features_df = spark.createDataFrame(
        [(row_id, [1.0]) for row_id in range(50)], "id bigint, values array<double>"
    )
    assert (
        repartition_and_checkpoint(
            spark.range(50), "id", 1, joined_to=features_df
        ).rdd.getNumPartitions()
        == 1
    )


def test_partial_sums_are_merged_by_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(partial_sums, "FAN_IN", 3)
    numbers_df = spark.range(0, 1000, 1, 11)
    sums = partial_sums.sum_over_batches(
        numbers_df,
        lambda batch: np.array([len(batch), batch[0].to_numpy().sum()]),
        (2,),
    )
    assert sums.tolist() == [1000, 499_500]


def test_large_partial_sums_are_merged_before_collecting_to_driver(spark, monkeypatch):
    numbers_df = spark.range(0, 1000, 1, 8)
    shape = (257, 256)
    collected_tables = []
    original_to_arrow = type(numbers_df).toArrow

    def spy_to_arrow(df):
        collected_tables.append(original_to_arrow(df))
        return collected_tables[-1]

    monkeypatch.setattr(type(numbers_df), "toArrow", spy_to_arrow)
    sums = partial_sums.sum_over_batches(
        numbers_df, lambda batch: np.full(shape, len(batch)), shape
    )
    assert (sums == 1000).all() and sum(map(len, collected_tables)) == 1


def test_map_in_pools_consumes_items_lazily_and_stops_on_failure(spark):
    def divide_and_get_pool(item: int) -> tuple[int, str]:
        return 100 // item, spark.sparkContext.getLocalProperty("spark.scheduler.pool")

    results, pools = zip(
        *map_in_pools(spark, divide_and_get_pool, range(1, 6), 2, "test"), strict=True
    )
    assert results == (100, 50, 33, 25, 20) and set(pools) <= {"test-0", "test-1"}
    assert spark.sparkContext.getLocalProperty("spark.scheduler.pool") is None
    with pytest.raises(ZeroDivisionError):
        map_in_pools(spark, divide_and_get_pool, range(10**12), 2, "test")
