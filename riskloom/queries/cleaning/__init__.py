"""Queries for column profiling, outlier handling, scaling and imputation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit.schema import (
    AMOUNT_COLS,
    CATEGORICAL_COLS,
    EXTERNAL_SCORE_COLS,
    ID_COL,
    get_model_feature_cols,
    get_numeric_feature_cols,
)
from riskloom.functions.rowwise import row_count
from riskloom.operators import category_imputation, imputation, outliers, profile
from riskloom.operators.columns import unpivot_columns, column_name_expr
from riskloom.operators.imputation import BATCH_COL
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import SPLIT_COL, read_table

BATCH_SIZE = 500
EXTREME_MAGNITUDE = 1e6


def _read_numeric_columns(
    spark: SparkSession, data_dir: str, table_name: str
) -> tuple[DataFrame, list[str]]:
    df = read_table(spark, data_dir, table_name)
    numeric_cols = get_numeric_feature_cols(df)
    return df.select(ID_COL, *numeric_cols), numeric_cols


def _read_with_null_count(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    applications_df = read_table(spark, data_dir, "loan_applications")
    return applications_df.selectExpr(
        ID_COL, *columns, f"{len(columns)} - {row_count(columns)} AS n_imputed"
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts, min/max, moments and exact quantiles for every numeric application column."""
    return profile.profile_columns(
        *_read_numeric_columns(spark, data_dir, "loan_applications")
    )


def column_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the quantiles used in outlier handling for every numeric application column."""
    return profile.estimate_quantiles(
        *_read_numeric_columns(spark, data_dir, "loan_applications")
    )


def zscore_to_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace values beyond three standard deviations with the median in the saved numeric features."""
    return outliers.replace_outliers_with_median(
        *_read_numeric_columns(spark, data_dir, "saved_features")
    )


def iqr_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip the saved numeric features to 1.5 interquartile ranges beyond their quartiles."""
    return outliers.clip_to_iqr_bounds(
        *_read_numeric_columns(spark, data_dir, "saved_features")
    )


def standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the saved numeric features to mean 0 and standard deviation 1."""
    return outliers.standardize(
        *_read_numeric_columns(spark, data_dir, "saved_features")
    )


def extreme_value_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove infinities from the side features and clip the tails of files with near-overflow values."""
    side_features_df = read_table(spark, data_dir, "side_features").dropDuplicates(
        ["file_name", ID_COL]
    )
    clipped_df = outliers.clip_extreme_groups(
        side_features_df, "file_name", "feature_value"
    )
    return clipped_df.select("file_name", ID_COL, "feature_value", "is_extreme")


def extreme_column_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove infinities from the saved numeric features and clip the tails of columns whose magnitude exceeds one million."""
    return outliers.clip_extreme_columns(
        *_read_numeric_columns(spark, data_dir, "saved_features"),
        trigger=EXTREME_MAGNITUDE,
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the numeric application columns with the column mean."""
    return imputation.impute_mean(
        *_read_numeric_columns(spark, data_dir, "loan_applications")
    )


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the categorical columns with the column mode."""
    return imputation.impute_mode(
        read_table(spark, data_dir, "loan_applications").select(
            ID_COL, *CATEGORICAL_COLS
        ),
        CATEGORICAL_COLS,
    )


def impute_batch_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the saved numeric features with the mean of each batch of 500 applications."""
    features_df, numeric_cols = _read_numeric_columns(spark, data_dir, "saved_features")
    return imputation.impute_batch_mean(
        features_df, numeric_cols, ID_COL, BATCH_SIZE
    ).select(ID_COL, BATCH_COL, *numeric_cols)


def impute_batch_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the categorical columns with the mode of each batch of 500 applications."""
    categorical_df = read_table(spark, data_dir, "loan_applications").select(
        ID_COL, *CATEGORICAL_COLS
    )
    return imputation.impute_batch_mode(
        categorical_df, CATEGORICAL_COLS, ID_COL, BATCH_SIZE
    ).select(ID_COL, BATCH_COL, *CATEGORICAL_COLS)


def impute_iterative_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in each categorical column with a random forest trained on the other five."""
    return category_imputation.impute_categories(
        _read_with_null_count(spark, data_dir, CATEGORICAL_COLS), CATEGORICAL_COLS
    )
