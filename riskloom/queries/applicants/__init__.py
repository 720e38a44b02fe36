"""Queries for repeat applicants and their history features."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit import applicants
from riskloom.credit.applicants import (
    APPLICANT_KEY,
    DAY_DIFF_FEATURES,
    DEFAULT_RATE_COL,
    HAS_APPLICANT_KEY,
    HistoryFeatures,
    with_applicant_key,
)
from riskloom.credit.schema import ID_COL, IS_LABELLED, LABEL_COL
from riskloom.credit.validation import build_stratified_folds
from riskloom.functions import evidence
from riskloom.operators.groups import find_duplicate_rows, with_group_number
from riskloom.operators.splits import FOLD_COL
from riskloom.plans import incremental
from riskloom.runtime import new_scratch_dir, stage
from riskloom.sources.tables import read_table


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def _select_features(
    feature_set: HistoryFeatures, applications_df: DataFrame
) -> DataFrame:
    return feature_set.add_to(applications_df).select(ID_COL, *feature_set.formulas)


def _with_contract_code(feature_set: HistoryFeatures) -> list[str]:
    feature_cols = list(feature_set.formulas)
    feature_cols.insert(
        feature_cols.index("application_month") + 1, "name_contract_type_encoded"
    )
    return feature_cols


def applicant_linking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each application's applicant number and the day differences that identify the applicant."""
    keyed_df = with_applicant_key(_applications(spark, data_dir)).select(
        ID_COL, *APPLICANT_KEY
    )
    return with_group_number(keyed_df, APPLICANT_KEY, "applicant_no").select(
        ID_COL, *DAY_DIFF_FEATURES, "applicant_no"
    )


def applicant_amount_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variation in credit, income, collateral and score across each applicant's applications."""
    return _select_features(
        applicants.AMOUNT_CHANGE_FEATURES, _applications(spark, data_dir)
    )


def applicant_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, time span and frequency of each applicant's applications."""
    return _select_features(applicants.TIMING_FEATURES, _applications(spark, data_dir))


def applicant_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each application's position in the applicant's history and the applicant's credit trend."""
    return _select_features(
        applicants.SEQUENCE_FEATURES, _applications(spark, data_dir)
    )


def applicant_diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct organizations, contract types and application months per applicant."""
    features_df = applicants.with_applicant_features(
        _applications(spark, data_dir), applicants.DIVERSITY_FEATURES
    )
    return features_df.select(
        ID_COL, *_with_contract_code(applicants.DIVERSITY_FEATURES)
    )


def applicant_target_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the applicant's default rate for each application, if they have at least two labelled applications."""
    features_df = stage(
        applicants.REPAYMENT_FEATURES.add_to(_applications(spark, data_dir)).select(
            ID_COL, LABEL_COL, DEFAULT_RATE_COL
        )
    )
    applicants.report_coverage(features_df)
    return features_df.select(ID_COL, DEFAULT_RATE_COL)


def applicant_target_mean_oof(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the applicant's out-of-fold default rate and the number of labels it is based on."""
    applications_df = _applications(spark, data_dir)
    folds = build_stratified_folds(applications_df)
    label_counts_df = applicants.build_label_count_features(folds.count).add_to(
        folds.assign(applications_df)
    )
    oof_counts = evidence.out_of_fold_counts(
        applicants.APPLICANT_LABEL_COUNTS_COL, [FOLD_COL]
    )
    rate_expr = evidence.positive_rate(oof_counts)
    return label_counts_df.selectExpr(
        ID_COL,
        LABEL_COL,
        FOLD_COL,
        f"{oof_counts.rows} AS n_seen",
        f"{rate_expr} AS {DEFAULT_RATE_COL}",
    )


def applicant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute all 29 applicant features with a single shuffle."""
    features_df = applicants.with_applicant_features(_applications(spark, data_dir))
    features_df = stage(
        features_df.select(
            ID_COL,
            LABEL_COL,
            *DAY_DIFF_FEATURES,
            *_with_contract_code(applicants.ALL_HISTORY_FEATURES),
        )
    )
    applicants.report_coverage(features_df)
    return features_df


def repeat_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return labelled applications that share an applicant key with another labelled one, treating nulls as equal."""
    labelled_df = with_applicant_key(_applications(spark, data_dir).where(IS_LABELLED))
    duplicates_df = find_duplicate_rows(labelled_df, APPLICANT_KEY, ID_COL, "n_alike")
    return duplicates_df.selectExpr(
        ID_COL, LABEL_COL, "n_alike", f"NOT {HAS_APPLICANT_KEY} AS incomplete"
    )


def applicant_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored applicant features and return the upserted rows."""
    path = new_scratch_dir(spark, "applicant-features")
    incremental.store_applicant_features(_applications(spark, data_dir), path)
    upserted_df = incremental.refresh_applicant_features(
        read_table(spark, data_dir, "application_feed"), path
    )
    output_cols = (
        "user_max_concurrent_loans",
        "dup_count",
        "user_max_credit_amount",
        DEFAULT_RATE_COL,
    )
    return upserted_df.select(ID_COL, "is_new", *output_cols)
