"""Model training and application scoring.

These queries use the full dataset with reduced search budgets. The jobs in ``riskloom.plans`` default to full budgets.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit.schema import (
    ID_COL,
    IS_LABELLED,
    LABEL_COL,
    get_numeric_feature_cols,
)
from riskloom.credit.validation import N_FOLDS
from riskloom.models.examples import TrainingData
from riskloom.models.forest import BaggedForest
from riskloom.runtime import new_scratch_dir, stage
from riskloom.sources.tables import read_table

_WIDTH_COLUMNS = ("width_1", "width_2")


def bagged_forest_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a 100-tree bagged forest and return each application's probability, vote count and predicted class."""
    applications_df = read_table(spark, data_dir, "loan_applications")
    dataset = TrainingData.of(
        applications_df, ID_COL, LABEL_COL, get_numeric_feature_cols(applications_df)
    )
    return (
        BaggedForest()
        .fit(dataset)
        .score(dataset.rows)
        .select(ID_COL, LABEL_COL, "score", "n_votes", "predicted")
    )
