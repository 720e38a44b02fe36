"""Queries that encode the categorical application columns as numeric features."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.credit.schema import CATEGORICAL_COLS, ID_COL, LABEL_COL
from riskloom.credit.validation import build_stratified_folds
from riskloom.operators.categories import LabelEncoder, OneHotEncoder
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table, save_table


def _read_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications").select(
        ID_COL, LABEL_COL, *CATEGORICAL_COLS
    )


def one_hot_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a one-hot encoded table with one boolean column per category level, and return its true cells."""
    applications_df = _read_categories(spark, data_dir)
    encoder = OneHotEncoder.fit(applications_df, CATEGORICAL_COLS)
    saved_table = save_table(
        encoder.transform(applications_df), new_scratch_dir(spark, "one-hot")
    )
    return encoder.true_cells(saved_table.rows, ID_COL)


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each category as its index in the column's sorted vocabulary."""
    applications_df = _read_categories(spark, data_dir)
    return (
        LabelEncoder.fit(applications_df, CATEGORICAL_COLS)
        .transform(applications_df)
        .drop(LABEL_COL, *CATEGORICAL_COLS)
    )
