"""Validation splits, evaluation metrics and hyperparameter search reports."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit import diagnostics
from riskloom.credit.schema import ID_COL, IS_LABELLED, LABEL_COL
from riskloom.credit.validation import build_stratified_folds, build_holdout_condition
from riskloom.operators import auc
from riskloom.plans.drift_report import report_drift
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import SPLIT_COL, read_table


def _read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "loan_applications")
        .where(IS_LABELLED)
        .select(ID_COL, LABEL_COL)
    )


def _read_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_table(spark, data_dir, "heldout_scores")
        .distinct()
        .join(_read_labels(spark, data_dir), ID_COL)
    )


def _read_search_log(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "search_trials"), read_table(
        spark, data_dir, "trial_reports"
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each labelled application to a stratified fold, numbered 1 to 5."""
    labels_df = _read_labels(spark, data_dir)
    return build_stratified_folds(labels_df).assign(labels_df)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled applications into a training set and a 20% validation holdout."""
    labels_df = _read_labels(spark, data_dir)
    return labels_df.selectExpr(
        "*",
        f"IF({build_holdout_condition(labels_df)}, 'valid', 'train') AS {SPLIT_COL}",
    )


def auc_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of each saved run: per fold, pooled, and averaged across folds."""
    report_df = auc.auc_by_fold(
        _read_labelled_scores(spark, data_dir), ["run_name"], "fold", "score", LABEL_COL
    )
    return report_df.withColumnRenamed("n_positives", "n_defaults")


def auc_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the pooled AUC of each saved run to within 0.001."""
    report_df = auc.approximate_auc(
        _read_labelled_scores(spark, data_dir), ["run_name"], "score", LABEL_COL
    )
    return report_df.withColumnRenamed("n_positives", "n_defaults")


def label_leak_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much target leakage inflates the predictive power of three label-based features."""
    return diagnostics.audit_target_leakage(
        read_table(spark, data_dir, "loan_applications")
    )


def riskiest_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-risk unlabelled applications according to a heuristic baseline."""
    return diagnostics.get_highest_risk_applications(
        read_table(spark, data_dir, "loan_applications")
    )


def feature_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-column drift of the unlabelled and newly delivered applications against the labelled ones."""
    applications_df, feed_df = (
        read_table(spark, data_dir, name)
        for name in ("loan_applications", "application_feed")
    )
    return report_drift(applications_df, feed_df, new_scratch_dir(spark, "drift"))
