"""Default rate among each application's nearest neighbours."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.credit.schema import ID_COL
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table


def _applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loan_applications")
