"""Assertion helpers and brute-force reference implementations shared across test modules."""

import time
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom import runtime
from riskloom.operators import joins, quantiles, running_median
from riskloom.sources import change_log
from tests.sample_tables import TABLE_KEYS


@contextmanager
def setting(spark: SparkSession, name: str, value: object) -> Iterator[None]:
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def large_table_paths(spark: SparkSession) -> Iterator[None]:
    """Lower size thresholds and disable AQE partition coalescing so small tables take the large-table code paths."""
    with pytest.MonkeyPatch.context() as monkeypatch, setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", False
    ):
        monkeypatch.setattr(joins, "BROADCAST_ROWS", 20)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 30)
        monkeypatch.setattr(quantiles, "COUNTABLE_ROWS", 12)
        monkeypatch.setattr(running_median, "WINDOW_ROWS", 8)
        monkeypatch.setattr(running_median, "BLOCK_ROWS", 8)
        monkeypatch.setattr(change_log, "ROWS_PER_BUCKET", 200)
        yield


def run_in_parallel(func: Callable, items: Sequence) -> dict[object, Future]:
    """Run ``func`` on all items in a thread pool and wait. Exceptions are raised by each future's ``result()``."""
    with ThreadPoolExecutor(6) as pool:
        return {item: pool.submit(func, item) for item in items}


def set_cache_budget(
    spark: SparkSession, monkeypatch: pytest.MonkeyPatch, n_bytes: float
) -> None:
    """Limit the total cache size across all model fits to ``n_bytes``."""
    monkeypatch.setattr(
        runtime,
        "CACHE_BYTES_PER_CORE",
        int(n_bytes / spark.sparkContext.defaultParallelism),
    )


def track_concurrent_calls(
    monkeypatch: pytest.MonkeyPatch, cls: type, name: str, stub: Callable | None = None
) -> list[int]:
    """Patch a method and return a list that records the number of in-flight calls at each invocation."""
    func = stub or getattr(cls, name)
    active_calls = []
    concurrency_counts = []

    def wrapper(*args):
        active_calls.append(args)
        time.sleep(0.1)
        concurrency_counts.append(len(active_calls))
        try:
            return func(*args)
        finally:
            active_calls.pop()

    monkeypatch.setattr(cls, name, wrapper)
    return concurrency_counts


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in TABLE_KEYS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def load(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def to_pandas(df: DataFrame, index: str | Sequence[str] | None = None) -> pd.DataFrame:
    """Convert ``df`` to pandas, with nulls as NaN, indexed and sorted by ``index`` if given."""
    result = df.toArrow().to_pandas()
    return result.set_index(index).sort_index() if index else result


def make_df(spark: SparkSession, **columns) -> DataFrame:
    """Create a DataFrame from lists or arrays. ``None`` becomes null and NaN stays NaN."""
    return spark.createDataFrame(pa.table(columns))


def column(df: DataFrame, name: str, order_by: str = "id") -> list:
    return [row[name] for row in sorted(df.collect(), key=lambda row: row[order_by])]


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order and floating-point error."""
    assert [(f.name, _normalize_type(f.type)) for f in actual.schema] == [
        (f.name, _normalize_type(f.type)) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    sortable_fields = [f for f in actual.schema if not pa.types.is_list(f.type)]
    sort_keys = [
        (f.name, "ascending")
        for f in sorted(sortable_fields, key=lambda f: pa.types.is_floating(f.type))
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        actual.column_names, actual.columns, expected.columns, strict=True
    ):
        if pa.types.is_floating(actual_col.type):
            assert (
                actual_col.is_null().to_pylist() == expected_col.is_null().to_pylist()
            ), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=2e-9,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def assert_close(actual, expected) -> None:
    np.testing.assert_allclose(
        np.asarray(actual, float), np.asarray(expected, float), rtol=1e-9, atol=1e-12
    )


def pairwise_auc(labels, scores) -> float:
    """Compute the AUC by comparing every positive with every negative."""
    labels = np.asarray(labels, float)
    scores = np.asarray(scores, float)
    has_score = ~np.isnan(scores)
    differences = (
        scores[has_score & (labels == 1), None]
        - scores[None, has_score & (labels == 0)]
    )
    return float(((differences > 0) + 0.5 * (differences == 0)).mean())


def reference_applicant_ids(applications: pd.DataFrame) -> pd.Series:
    """Return each row's applicant ID, or NaN if its applicant key is incomplete."""
    days = applications[
        ["days_birth", "days_registration", "days_id_publish", "days_employed"]
    ]
    day_diffs = (
        days.replace({"days_employed": {365243: np.nan}})
        .astype(float)
        .diff(axis=1)
        .iloc[:, 1:]
    )
    keys = day_diffs.join(applications[["code_gender", "name_education_type"]])
    return keys.groupby(list(keys)).ngroup()


def assert_balanced_folds(result: pd.DataFrame, n_folds: int = 5) -> None:
    assert result["fold"].isna().equals(result["target"].isna())
    for _, rows in result.groupby("target"):
        sizes = rows["fold"].value_counts().reindex(range(1, n_folds + 1), fill_value=0)
        assert sizes.sum() == len(rows) and sizes.max() - sizes.min() <= 1


def assert_median_pruning(log: pd.DataFrame, n_trials: int) -> None:
    """Assert that a search log indexed by ``trial_no`` and ``fold`` follows median pruning and flags the best trial."""
    aucs = log["auc"].unstack()
    trials = log.groupby("trial_no").last()
    assert trials.index.tolist() == list(range(n_trials))
    completed_aucs = aucs[trials["trial_state"] == "complete"]
    assert len(completed_aucs) >= 5 and not completed_aucs.duplicated().any()
    for trial_no, trial_aucs in aucs[5:].iterrows():
        below_median = (
            trial_aucs.cummax() < completed_aucs.loc[: trial_no - 1].median()
        )[trial_aucs.notna()]
        assert below_median.tolist() == [False] * (len(below_median) - 1) + [
            trial_no not in completed_aucs.index
        ]
    assert trials.query("is_best").index.tolist() == [
        completed_aucs.mean(axis=1).idxmax()
    ]


def reference_early_stopping(losses, patience: int, max_steps: int) -> tuple[int, int]:
    """Return the best step and the stopping step, both 1-based."""
    best_step = 1
    for step, loss in enumerate(losses, 1):
        best_step = step if loss < losses[best_step - 1] else best_step
        if step in (best_step + patience, max_steps):
            return best_step, step
    raise AssertionError("The log ends before training should have.")


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_files_read(df: DataFrame) -> int:
    """Count the files read by the Parquet scans of ``df`` after partition pruning."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "Scan parquet" in leaf.nodeName()
    ]
    return sum(scan.selectedPartitions().totalNumberOfFiles() for scan in scans)


def _normalize_type(data_type: pa.DataType) -> str:
    return (
        f"list<{data_type.value_type}>"
        if pa.types.is_list(data_type)
        else str(data_type)
    )
