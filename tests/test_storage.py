import math
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from riskloom.runtime import new_scratch_dir, get_shared_dir
from riskloom.sources import change_log
from riskloom.sources.change_log import ChangeLog
from riskloom.sources.manifest import fingerprint
from riskloom.sources.tables import (
    load_table,
    read_csv,
    require_table,
    load_table_if_matching,
    save_split,
    save_table,
)
from tests.support import column, count_files_read, physical_plan, make_df


def read_csv_lines(directory: str | Path) -> list[str]:
    return [
        line
        for part_file in sorted(Path(directory).glob("*.csv"))
        for line in part_file.read_text().splitlines()
    ]


def make_failing_df(spark):
    return spark.range(0, 4, 1, 2).selectExpr(
        "id", "IF(id = 3, raise_error('lost'), id) AS value"
    )


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_dir(spark)
    assert base_dir in new_scratch_dir(spark, "x") != new_scratch_dir(spark, "x")


def test_load_table_ignores_incomplete_writes(spark, tmp_path):
    path = str(tmp_path / "table")
    spark.range(9).write.parquet(f"{path}/v000001")
    assert load_table(spark, path) is None
    save_table(spark.range(2), path)
    with pytest.raises(PySparkException):
        save_table(make_failing_df(spark), path)
    assert require_table(spark, path).rows.count() == 2
    assert save_table(spark.range(3), path).folder == require_table(spark, path).folder


def test_save_table_preserves_previous_version_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep me")
    first_version = save_table(spark.range(2), str(tmp_path))
    save_table(spark.range(3), str(tmp_path))
    assert first_version.rows.count() == 2 and (tmp_path / "notes.txt").exists()


def test_load_table_if_matching_requires_same_settings(spark, tmp_path):
    save_table(spark.range(1), str(tmp_path), notes={"settings": {"sizes": (1, 2)}})
    assert load_table_if_matching(spark, str(tmp_path), {"sizes": (1, 2)})
    assert not load_table_if_matching(spark, str(tmp_path), {"sizes": (1,)})


def test_fingerprint_ignores_row_order_but_detects_data_and_schema_changes(spark):
    def fingerprint_rows(*rows: tuple, schema: str = "a int, b int"):
        return fingerprint(spark.createDataFrame(rows, schema))

    assert fingerprint_rows((1, None), (2, 3)) == fingerprint_rows((2, 3), (1, None))
    row = (1, None)
    assert (
        len(
            {
                fingerprint_rows(row),
                fingerprint_rows(row[::-1]),
                fingerprint_rows(row, row),
                fingerprint_rows(row, schema="a int, c int"),
                fingerprint_rows(),
            }
        )
        == 5
    )


def test_csv_round_trip_preserves_values_and_types_with_empty_split(spark, tmp_path):
    df = make_df(
        spark,
        id=range(6),
        x=[0.1 + 0.2, 5e-324, math.inf, -math.inf, math.nan, None],
        flag=[True, False, None] * 2,
        text=[" padded ", "", None, 'a "b", c', "two\nlines", "back\\slash"],
        nothing=pa.nulls(6, pa.int32()),
    )
    saved_table = save_split(df, str(tmp_path), "true", "csv")
    assert (
        saved_table.part("train").dtypes == df.dtypes
        and saved_table.part("test").count() == 0
    )
    assert sorted(saved_table.part("train").collect()) == sorted(
        df.replace(math.nan, None).collect()
    )
    assert read_csv_lines(f"{saved_table.folder}/split_name=test") == [
        "id,x,flag,text,nothing"
    ]


def test_read_csv_lowercases_column_names_and_infers_schema(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'ID,RATIO,FLAG,NAME\n1,inf,True,"a, ""b"""\n2,NaN,False,\n'
    )
    assert list(
        map(
            tuple,
            read_csv(spark, str(tmp_path))
            .select("id", "ratio", "flag", "name")
            .collect(),
        )
    ) == [
        (1, math.inf, True, 'a, "b"'),
        (2, None, False, None),
    ]


def test_change_log_applies_inserts_and_upserts_and_recovers_from_failed_write(
    spark, tmp_path
):
    table = ChangeLog(spark, str(tmp_path), ["id"])
    expected = {}
    id_batches = [
        range(3000),
        [1, 2],
        [2, 5000],
        [],
        [1, 5000, 5001],
        [7],
        range(2990, 9000),
        [2],
        [9001],
    ]
    for step, ids in enumerate(id_batches):
        batch_df = make_df(
            spark,
            value=pa.array([step] * len(ids), pa.int64()),
            id=pa.array(ids, pa.int64()),
        )
        if step % 3 == 1:
            table.insert_new(batch_df)
            expected = dict.fromkeys(ids, step) | expected
        else:
            table.upsert(batch_df)
            expected |= dict.fromkeys(ids, step)
        assert sorted((row.id, row.value) for row in table.read().collect()) == sorted(
            expected.items()
        )
    with pytest.raises(PySparkException):
        table.upsert(make_failing_df(spark))
    assert {row.id: row.value for row in table.read().collect()} == expected
    table.upsert(make_df(spark, id=[2], value=[99]))
    assert {row.id: row.value for row in table.read().collect()} == expected | {2: 99}


def test_small_key_lookup_avoids_full_table_scan_and_shuffle(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(change_log, "ROWS_PER_BUCKET", 1000)
    table = ChangeLog(spark, str(tmp_path), ["id"])
    table.insert_new(
        spark.range(50_000).selectExpr("id * 7919 % 50000 AS id", "'old' AS value")
    )
    keys_df = make_df(spark, id=pa.array([5, 31_000, 99_999, None], pa.int32()))
    assert "Exchange hashpartitioning" not in physical_plan(table.matching(keys_df))

    table.upsert(make_df(spark, id=[5, 6], value=["new", "new"]))
    matched_df = table.matching(keys_df)
    assert count_files_read(matched_df) <= 4 < 50 <= count_files_read(table.read())
    assert (
        "Exchange hashpartitioning"
        not in physical_plan(matched_df).split("BroadcastHashJoin")[1]
    )
    assert sorted(matched_df.collect()) == [(5, "new"), (31_000, "old")]
    assert table.matching(make_df(spark, id=[99_999])).count() == 0
