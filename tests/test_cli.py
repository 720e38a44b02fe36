import pytest

from riskloom.cli import Jobs, build_parser, main, load_table
from tests.support import to_pandas, load


def run(job: str, input_path, output_path, *options: str) -> None:
    main([job, "--input", str(input_path), "--output", str(output_path), *options])


def test_help_lists_every_job():
    usage = build_parser().format_help()
    assert all(
        name.replace("_", "-") in usage
        for name in vars(Jobs)
        if not name.startswith("_")
    )


def test_merges_streamed_table_into_stored_table(spark, small_dir, tmp_path):
    run(
        "stream",
        f"{small_dir}/application_feed.parquet",
        tmp_path / "live",
        "--table",
        "ingest",
    )
    stored_path = f"{small_dir}/loan_applications.parquet"
    run(
        "merge",
        tmp_path / "live/applications",
        tmp_path / "merged",
        "--applications",
        stored_path,
    )
    expected_ids = {
        *load(small_dir, "application_feed")["sk_id_curr"],
        *load(small_dir, "loan_applications")["sk_id_curr"],
    }
    assert sorted(
        to_pandas(load_table(spark, str(tmp_path / "merged")))["sk_id_curr"]
    ) == sorted(expected_ids)
