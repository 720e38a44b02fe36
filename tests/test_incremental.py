from riskloom.cli import load_table
from riskloom.credit.applicants import HistoryFeatures, with_applicant_features
from riskloom.operators.columns import with_columns
from riskloom.plans import incremental
from riskloom.queries import loading, get_reference_sql
from riskloom.sources.tables import read_table
from tests.support import assert_same_rows, load, run_sql


def test_merge_is_idempotent_after_interruption_or_rerun(spark, awkward_dir, tmp_path):
    applications_df, feed_df = (
        read_table(spark, awkward_dir, name)
        for name in ("loan_applications", "application_feed")
    )
    incremental.store_applications(applications_df, str(tmp_path))
    feed_df.write.parquet(f"{tmp_path}/v000002")
    for _ in range(2):
        incremental.store_applications(applications_df, str(tmp_path))
        merged_df = incremental.merge_feed(
            feed_df.select(*reversed(feed_df.columns)), str(tmp_path)
        )
        assert_same_rows(
            merged_df.toArrow(),
            run_sql(get_reference_sql(loading.application_merge), awkward_dir),
        )


def test_incremental_feature_refresh_matches_full_rebuild(spark, awkward_dir, tmp_path):
    applications_df, feed_df = (
        read_table(spark, awkward_dir, name)
        for name in ("loan_applications", "application_feed")
    )
    feed_df = with_columns(
        feed_df,
        {"name_contract_type": "IF(feed_id % 5 = 0, 'A new type', name_contract_type)"},
    )
    path = f"{tmp_path}/features"
    incremental.store_applicant_features(applications_df, path)
    assert incremental.refresh_applicant_features(feed_df, path).count() > 0
    assert incremental.refresh_applicant_features(feed_df, path).count() == 0

    incremental.store_applications(applications_df, f"{tmp_path}/applications")
    rebuilt_df = with_applicant_features(
        incremental.merge_feed(feed_df, f"{tmp_path}/applications")
    )
    stored_df = incremental.read_applicant_features(spark, path)
    assert (
        "name_contract_type_encoded" in stored_df.columns
        and load_table(spark, path).columns == stored_df.columns
    )
    assert_same_rows(
        stored_df.toArrow(), rebuilt_df.select(*stored_df.columns).toArrow()
    )


def test_history_features_do_not_rescan_stored_table_on_refresh(
    spark, small_dir, tmp_path, monkeypatch
):
    incremental.store_applicant_features(
        read_table(spark, small_dir, "loan_applications"), str(tmp_path)
    )
    input_files, add_to = [], HistoryFeatures.add_to
    monkeypatch.setattr(
        HistoryFeatures,
        "add_to",
        lambda self, df: input_files.extend(df.inputFiles()) or add_to(self, df),
    )
    changed_df = incremental.refresh_applicant_features(
        read_table(spark, small_dir, "application_feed"), str(tmp_path)
    )
    assert not changed_df.where("NOT is_new").isEmpty() and not any(
        str(tmp_path) in path for path in input_files
    )
