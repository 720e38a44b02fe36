"""Read input tables and save results so that a restarted job can resume from them."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from riskloom.functions.sql import Sql, ident
from riskloom.operators.columns import TEXT_TYPES, nan_to_null, with_columns
from riskloom.operators.progress import observed
from riskloom.runtime import map_concurrently, parquet_writer
from riskloom.sources.versions import (
    Version,
    latest_version,
    publish,
    latest_version_if_matching,
)

logger = logging.getLogger(__name__)

SPLIT_COL = "split_name"
TRAIN, TEST = "train", "test"

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# With this as the reader's nullValue, an empty field is still read as null but a quoted empty string is not.
_NUL_SENTINEL = "\0"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or directory ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files with a common header, lowercasing names and inferring the schema from all rows."""
    df = spark.read.options(
        **CSV_OPTIONS, inferSchema=True, positiveInf="inf", negativeInf="-inf"
    ).csv(path)
    return nan_to_null(df.toDF(*(name.lower() for name in df.columns)))


@dataclass(frozen=True)
class SavedTable:
    """A committed table read back from its directory, with the metadata recorded by its writer."""

    rows: DataFrame
    folder: str
    notes: Mapping[str, Any]

    @property
    def n_rows(self) -> int:
        """The row count of a table saved by ``save_split``, recorded at write time."""
        return sum(self.notes["rows"].values())

    def part(self, split_name: str) -> DataFrame:
        """Return the ``train`` or ``test`` rows of a table saved by ``save_split``, reading only that partition."""
        return self.rows.where(f"{SPLIT_COL} = '{split_name}'").drop(SPLIT_COL)


def save_table(
    df: DataFrame,
    path: str,
    file_format: str = "parquet",
    notes: Mapping[str, Any] | None = None,
) -> SavedTable:
    """Write ``df`` as a new version of the table at ``path``. With CSV, NaN values are read back as null."""
    metadata = {"format": file_format, "schema": df.schema.jsonValue()}
    version = publish(
        df.sparkSession,
        path,
        _build_writer(df, file_format).save,
        metadata | dict(notes or {}),
    )
    return _load_version(df.sparkSession, version)


def save_split(
    df: DataFrame,
    path: str,
    is_train: Sql,
    file_format: str = "parquet",
    sort_by: str | None = None,
    notes: Mapping[str, Any] | None = None,
) -> SavedTable:
    """Write train and test splits with the same schema in one atomic commit.

    The splits are stored in the partitions ``split_name=train`` and ``split_name=test`` and read back as one table
    with a ``split_name`` column. Writing both in one pass requires a sort, so that is done only when ``sort_by``
    already requests sorted files; otherwise each split is written from its own filtered scan.
    """
    spark = df.sparkSession
    tagged_df = with_columns(df, {SPLIT_COL: f"IF({is_train}, '{TRAIN}', '{TEST}')"})

    def write_split(version_dir: str, name: str) -> int:
        split_df, observation = observed(
            tagged_df.where(f"{SPLIT_COL} = '{name}'").drop(SPLIT_COL),
            n_rows="count(*)",
        )
        _build_writer(split_df, file_format).save(f"{version_dir}/{SPLIT_COL}={name}")
        return observation.get["n_rows"]

    def write_all_splits(version_dir: str) -> dict[str, Any]:
        row_counts = dict.fromkeys((TRAIN, TEST), 0)
        if sort_by:
            observed_df, observation = observed(
                tagged_df,
                **{name: f"count_if({SPLIT_COL} = '{name}')" for name in row_counts},
            )
            _build_writer(
                observed_df.sortWithinPartitions(SPLIT_COL, ident(sort_by)), file_format
            ).partitionBy(SPLIT_COL).save(version_dir)
            row_counts = observation.get
        pending_splits = [
            name for name, row_count in row_counts.items() if not row_count
        ]
        written_counts = map_concurrently(
            spark, lambda name: write_split(version_dir, name), pending_splits
        )
        return {
            "rows": row_counts | dict(zip(pending_splits, written_counts, strict=True))
        }

    metadata = {"format": file_format, "schema": tagged_df.schema.jsonValue()}
    return _load_version(
        spark, publish(spark, path, write_all_splits, metadata | dict(notes or {}))
    )


def load_table(spark: SparkSession, path: str) -> SavedTable | None:
    """Load the latest committed version of the table at ``path``, or return ``None`` if there is none."""
    version = latest_version(spark, path)
    return _load_version(spark, version) if version else None


def require_table(spark: SparkSession, path: str) -> SavedTable:
    saved_table = load_table(spark, path)
    if saved_table is None:
        raise FileNotFoundError(f"There is no finished table at {path}.")
    return saved_table


def load_table_if_matching(
    spark: SparkSession, path: str, settings: Mapping[str, Any]
) -> SavedTable | None:
    """Load the latest committed table at ``path`` if its metadata has the same ``settings``, else return ``None``."""
    version = latest_version_if_matching(spark, path, settings)
    if version is None:
        return None
    logger.info("Resuming from the finished table in %s", version.folder)
    return _load_version(spark, version)


def _build_writer(df: DataFrame, file_format: str) -> DataFrameWriter:
    if file_format == "csv":
        return nan_to_null(df).write.format("csv").options(**CSV_OPTIONS)
    return (
        parquet_writer(df) if file_format == "parquet" else df.write.format(file_format)
    )


def _load_version(spark: SparkSession, version: Version) -> SavedTable:
    schema = StructType.fromJson(version.notes["schema"])
    reader = spark.read.format(version.notes["format"]).schema(schema)
    if version.notes["format"] == "csv":
        # multiLine makes files unsplittable, so enable it only if a text column could contain line breaks.
        has_text = any(
            isinstance(field.dataType, TEXT_TYPES)
            for field in schema
            if field.name != SPLIT_COL
        )
        reader = reader.options(
            **CSV_OPTIONS, multiLine=has_text, nullValue=_NUL_SENTINEL
        )
    return SavedTable(reader.load(version.folder), version.folder, version.notes)
