"""Queries that run each streaming job until it has processed the entire delivery feed."""

from pyspark.sql import DataFrame, SparkSession
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table, table_path
from riskloom.streaming import (
    applicant_history,
    applicant_matches,
    category_encodings,
    ingest,
)
