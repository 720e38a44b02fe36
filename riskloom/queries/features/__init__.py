"""Row-level application features, grouped by topic, and the combined feature tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit import row_features
from riskloom.credit.schema import ID_COL, LABEL_COL, get_model_feature_cols
from riskloom.models.examples import FEATURES_COL, feature_array_expr
from riskloom.operators.feature_set import FeatureSet
from riskloom.runtime import new_scratch_dir, spread
from riskloom.sources.tables import SPLIT_COL, read_table

MATRIX_MISSING_VALUE = -999.0


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")


def _select_features(feature_set: FeatureSet, applications_df: DataFrame) -> DataFrame:
    return feature_set.add_to(applications_df).select(ID_COL, *feature_set.formulas)


def amount_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ratios and differences of income, credit, instalment and goods price."""
    return _select_features(
        row_features.build_amount_ratio_features(), _applications(spark, data_dir)
    )


def household_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for amounts per household member, social circle defaults and region ratings."""
    return _select_features(
        row_features.build_household_features(), _applications(spark, data_dir)
    )


def amount_per_time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute amounts relative to applicant age, job tenure and document age."""
    return _select_features(
        row_features.build_amount_time_features(), _applications(spark, data_dir)
    )


def score_combination_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute interactions of the external scores with each other, with amounts and with time features."""
    return _select_features(
        row_features.build_score_interaction_features(), _applications(spark, data_dir)
    )


def score_row_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, dispersion, minimum and maximum of each application's non-null external scores."""
    return _select_features(
        row_features.build_score_stat_features(), _applications(spark, data_dir)
    )


def age_tenure_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute durations in years, age groups and tenure relative to age."""
    return _select_features(
        row_features.build_age_tenure_features(), _applications(spark, data_dir)
    )


def day_offset_expansion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute magnitudes, ratios, differences and statistics of the five day offsets."""
    return _select_features(
        row_features.build_day_offset_features(), _applications(spark, data_dir)
    )


def indicator_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute indicator flags for social circle, credit enquiries, income, job, family and education."""
    return _select_features(row_features.indicators(), _applications(spark, data_dir))


def implied_interest_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate and implied periodic interest rates of each loan."""
    loans_df = spread(_applications(spark, data_dir))
    return row_features.with_interest_rates(loans_df).select(
        ID_COL, *row_features.INTEREST_FEATURES
    )


def feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assemble the saved numeric and boolean features into one array, filling missing values with -999."""
    features_df = read_table(spark, data_dir, "saved_features")
    array_expr = feature_array_expr(
        features_df, get_model_feature_cols(features_df), MATRIX_MISSING_VALUE
    )
    return features_df.selectExpr(ID_COL, LABEL_COL, f"{array_expr} AS {FEATURES_COL}")
