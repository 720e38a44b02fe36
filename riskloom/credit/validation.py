"""Validation splits for loan applications. All jobs share these seeds so that fold assignments are consistent."""

from pyspark.sql import DataFrame

from riskloom.credit.schema import ID_COL, LABEL_COL
from riskloom.functions.sql import Sql
from riskloom.operators.splits import Folds, holdout, stratified_folds

N_FOLDS = 5
FOLD_SEED = 69
NEURAL_SEED = 42

# When a table is split by id, applications with this id or higher form the test set.
FIRST_TEST_ID = 171202


def build_stratified_folds(
    applications: DataFrame, n_folds: int = N_FOLDS, seed: int = FOLD_SEED
) -> Folds:
    """Split the labelled applications into stratified folds that preserve the default rate."""
    return stratified_folds(applications, ID_COL, LABEL_COL, n_folds, seed)


def build_holdout_condition(applications: DataFrame) -> Sql:
    """Return a SQL condition that selects 20% of the labelled applications as a holdout set."""
    return holdout(applications, ID_COL, LABEL_COL, NEURAL_SEED)
