"""Ingestion and export queries: CSV deliveries, merges, saved tables and submissions."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.credit.schema import ID_COL, IS_LABELLED, LABEL_COL
from riskloom.credit.validation import FIRST_TEST_ID
from riskloom.operators.columns import (
    aggregate,
    unpivot_columns,
    columns_matching,
    column_name_expr,
    with_columns,
)
from riskloom.plans import incremental
from riskloom.runtime import new_scratch_dir, spread, stage
from riskloom.sources.tables import SPLIT_COL, read_table, save_split, save_table


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "application_lines"))


def application_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into the stored applications and return the result, keeping the first version of each id."""
    path = new_scratch_dir(spark, "applications")
    incremental.store_applications(
        read_table(spark, data_dir, "loan_applications"), path
    )
    return incremental.merge_feed(read_table(spark, data_dir, "application_feed"), path)


def split_by_id_cut(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a train/test split at a fixed id threshold with the labelled/unlabelled split."""
    applications_df = read_table(spark, data_dir, "loan_applications")
    saved_table = save_split(
        applications_df, new_scratch_dir(spark, "split"), f"{ID_COL} < {FIRST_TEST_ID}"
    )
    agg_exprs = {
        "n_rows": "count(*)",
        "n_defaults": f"count_if({LABEL_COL} = 1)",
        "min_id": f"min({ID_COL})",
        "max_id": f"max({ID_COL})",
    }
    return aggregate(
        with_columns(saved_table.rows, {"labelled": IS_LABELLED}),
        [SPLIT_COL, "labelled"],
        agg_exprs,
    )
