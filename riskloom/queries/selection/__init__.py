"""Feature selection, and feature generation from the selected features."""

from itertools import combinations

from pyspark.sql import DataFrame, SparkSession
from riskloom.credit.schema import (
    ID_COL,
    LABEL_COL,
    get_model_feature_cols,
    get_numeric_feature_cols,
)
from riskloom.functions.sql import typed_array, ident
from riskloom.functions.values import finite
from riskloom.operators.columns import (
    unpivot_columns,
    create_local_df,
    column_name_expr,
    select_columns,
)
from riskloom.operators.profile import summarize
from riskloom.plans.screening import rank_by_knn_mutual_information, screen_features
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table, save_table


def _read_saved_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "saved_features")


def mutual_information_unbinned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all saved features by k-NN mutual information with the label and mark the top 20 as selected."""
    return rank_by_knn_mutual_information(
        _read_saved_features(spark, data_dir), new_scratch_dir(spark, "information")
    )


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the numeric application columns and side features, then rank them by relevance to the label."""
    applications_df, side_df = (
        read_table(spark, data_dir, name)
        for name in ("loan_applications", "side_features")
    )
    return screen_features(
        applications_df, side_df, new_scratch_dir(spark, "screening")
    )
