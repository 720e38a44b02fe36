"""Data drift monitoring between the training applications and the applications to be scored."""

from pyspark.sql import DataFrame

from riskloom.credit.deliveries import first_deliveries
from riskloom.credit.schema import ID_COL, IS_LABELLED, LABEL_COL
from riskloom.operators.drift import drift
from riskloom.runtime import stage
from riskloom.sources.tables import save_table


def report_drift(
    applications_df: DataFrame, feed_df: DataFrame | None, output_path: str
) -> DataFrame:
    """Compute each column's ``drift`` against the labelled applications, write it to ``output_path`` and return it.

    The ``test`` batch holds the unlabelled applications; ``feed`` holds the first delivery of each ID not yet stored.
    """
    batches = {"test": applications_df.where(f"NOT {IS_LABELLED}")}
    if feed_df is not None:
        batches["feed"] = stage(
            first_deliveries(feed_df).join(
                applications_df.select(ID_COL), ID_COL, "left_anti"
            )
        )
    report_df = drift(
        applications_df.where(IS_LABELLED),
        batches,
        applications_df.drop(ID_COL, LABEL_COL).columns,
    )
    return save_table(report_df, output_path).rows
