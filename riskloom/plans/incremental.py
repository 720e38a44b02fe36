"""Incremental, idempotent merges of newly delivered applications into stored tables."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.credit import applicants
from riskloom.credit.applicants import (
    APPLICANT_KEY,
    ALL_HISTORY_FEATURES,
    HAS_APPLICANT_KEY,
    HISTORY_INPUT_COLS,
    with_applicant_key,
)
from riskloom.credit.deliveries import application_columns, first_deliveries
from riskloom.credit.schema import ID_COL, LABEL_COL
from riskloom.operators.columns import with_columns
from riskloom.runtime import checkpoint, stage
from riskloom.sources.change_log import ChangeLog


def store_applications(applications_df: DataFrame, path: str) -> None:
    """Insert applications into the stored table with ``origin`` set to ``stored``, skipping existing IDs."""
    ChangeLog(applications_df.sparkSession, path, [ID_COL]).insert_new(
        with_columns(applications_df, {"origin": "'stored'"})
    )


def merge_feed(feed_df: DataFrame, path: str) -> DataFrame:
    """Insert the first delivery of each new ID with ``origin`` set to ``feed``, and return the stored table."""
    table = ChangeLog(feed_df.sparkSession, path, [ID_COL])
    table.insert_new(
        first_deliveries(feed_df).selectExpr(
            *application_columns(feed_df), "'feed' AS origin"
        )
    )
    return table.read()


def store_applicant_features(applications_df: DataFrame, path: str) -> None:
    """Compute and store the applicant features along with their input columns, unless the table already exists."""
    table = ChangeLog(applications_df.sparkSession, path, [ID_COL])
    if not table.exists():
        table.create(
            ALL_HISTORY_FEATURES.add_to(applications_df.select(*HISTORY_INPUT_COLS)),
            APPLICANT_KEY,
            applications_df.count(),
        )


def refresh_applicant_features(feed_df: DataFrame, path: str) -> DataFrame:
    """Insert the feed's new IDs and recompute features for the affected applicants only.

    The table is partitioned by applicant, so full rows are read only from the affected partitions. Returns the
    upserted rows; ``is_new`` distinguishes inserted applications from existing ones.
    """
    table = ChangeLog(feed_df.sparkSession, path, [ID_COL])
    new_df = checkpoint(
        table.unknown(first_deliveries(feed_df).select(*HISTORY_INPUT_COLS))
    )
    affected_df = table.matching(
        with_applicant_key(new_df).where(HAS_APPLICANT_KEY), APPLICANT_KEY
    )
    existing_df = affected_df.selectExpr(*HISTORY_INPUT_COLS, "false AS is_new")
    # History features scan their input several times; materialize it to avoid repeating the stored table lookup.
    combined_df = stage(
        new_df.selectExpr("*", "true AS is_new").unionByName(existing_df)
    )
    upserts_df = checkpoint(ALL_HISTORY_FEATURES.add_to(combined_df))
    if not new_df.isEmpty():
        table.upsert(upserts_df)
    return upserts_df


def read_current_rows(table: ChangeLog) -> DataFrame:
    """Return the current rows of a stored table. Applicant features match those of a full rebuild.

    Their contract type is label-encoded at read time, since a single new type could shift the code on every stored row.
    """
    stored_df = table.read()
    if ALL_HISTORY_FEATURES.formulas.keys() <= set(stored_df.columns):
        return applicants.encode_contract_type(
            stored_df, applicants.fit_contract_type_encoder(stored_df)
        )
    return stored_df


def read_applicant_features(spark: SparkSession, path: str) -> DataFrame:
    return read_current_rows(ChangeLog(spark, path, [ID_COL]))
