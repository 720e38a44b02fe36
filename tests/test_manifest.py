"""Tests for resuming from the input file manifest and for metrics collected during a write."""

import os
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql.functions import col, udf

from riskloom.credit.schema import ID_COL, LABEL_COL
from riskloom.operators.progress import StageRowCounter
from riskloom.sources.manifest import fingerprint
from riskloom.sources.tables import read_table, save_split
from tests.support import load


def corrupt_preserving_size_and_mtime(path: Path) -> None:
    """Overwrite a file with zero bytes, preserving its size and modification time."""
    original_stat = path.stat()
    path.write_bytes(bytes(original_stat.st_size))
    os.utime(path, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@pytest.fixture
def folder(tmp_path) -> Path:
    (input_dir := tmp_path / "input").mkdir()
    pd.DataFrame({ID_COL: [1, 2, 3], LABEL_COL: [0, 1, None]}).to_parquet(
        input_dir / "a b+%20[1]{x}.parquet"
    )
    return input_dir


def test_fingerprint_distinguishes_different_queries_over_same_files(spark, folder):
    def build_variants():
        df = spark.read.parquet(str(folder))
        udf_dfs = [
            df.withColumn(
                ID_COL, udf(lambda key, offset=offset: key + offset, "bigint")(ID_COL)
            )
            for offset in (1, 2)
        ]
        filtered_dfs = [df.where(f"{ID_COL} > {threshold}") for threshold in (1, 2)]
        return [
            df,
            df.union(df),
            df.limit(1),
            df.withColumn(ID_COL, col(ID_COL) + 1),
            *filtered_dfs,
            *udf_dfs,
        ]

    fingerprints = list(map(fingerprint, build_variants()))
    assert len(set(fingerprints)) == len(fingerprints) and fingerprints == [
        fingerprint(df.repartition(2)) for df in build_variants()
    ]


@pytest.mark.parametrize("sort_by", [None, "id"])
def test_save_split_records_row_count_per_split(spark, tmp_path, sort_by):
    for condition, expected_counts in (("id < 3", [3, 7]), ("true", [10, 0])):
        saved = save_split(spark.range(10), str(tmp_path), condition, sort_by=sort_by)
        assert [
            saved.notes["rows"][name] for name in ("train", "test")
        ] == expected_counts and saved.rows.count() == 10


def test_stage_row_counter_reports_fan_out_in_a_single_job(spark):
    counter = StageRowCounter()
    tracker = spark.sparkContext.statusTracker()
    exploded_df = counter.after("reading", spark.range(10)).selectExpr(
        "explode(array(id, id)) AS id"
    )
    previous_job_ids = set(tracker.getJobIdsForGroup())
    counter.after("doubling", exploded_df, largest="max(id)").write.format("noop").mode(
        "append"
    ).save()
    assert counter.report() == {
        "reading": {"n_rows": 10},
        "doubling": {"n_rows": 20, "largest": 9},
    }
    assert len(set(tracker.getJobIdsForGroup()) - previous_job_ids) <= 1
