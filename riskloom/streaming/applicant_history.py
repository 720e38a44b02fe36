"""Streaming aggregation of each applicant's application count, credit range and time span."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.credit.applicants import (
    APPLICANT_KEY,
    DAY_DIFF_FEATURES,
    HAS_APPLICANT_KEY,
    with_applicant_key,
)
from riskloom.credit.schema import ID_COL
from riskloom.operators.columns import aggregate
from riskloom.sources.change_log import ChangeLog
from riskloom.streaming.feed import for_each_batch, without_repeats

_SCHEMA = (
    "".join(
        f"{name} {'double' if name in DAY_DIFF_FEATURES else 'string'}, "
        for name in APPLICANT_KEY
    )
    + "n_applications bigint, user_min_credit_amount double, user_max_credit_amount double, "
    + "user_days_difference double"
)


def start(feed: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that upserts the applicants changed by each micro-batch. Corrections count toward the ranges.

    Streaming aggregations do not support distinct counts, so each record is exploded into an id row and a values
    row, which are deduplicated before aggregation. Deduplication state is keyed by the whole row, which distributes
    even a heavily skewed applicant across all partitions.
    """
    id_struct = f"struct({ID_COL} AS id, double(NULL) AS credit, double(NULL) AS day)"
    values_struct = (
        "struct(bigint(NULL) AS id, amt_credit AS credit, days_registration AS day)"
    )
    exploded_df = (
        with_applicant_key(feed)
        .where(HAS_APPLICANT_KEY)
        .selectExpr(*APPLICANT_KEY, f"inline(array({id_struct}, {values_struct}))")
    )
    agg_exprs = {
        "n_applications": "count(id)",
        "user_min_credit_amount": "min(credit)",
        "user_max_credit_amount": "max(credit)",
        "user_days_difference": "max(day) - min(day)",
    }
    updates_df = aggregate(
        without_repeats(exploded_df, exploded_df.columns), APPLICANT_KEY, agg_exprs
    )
    return for_each_batch(
        updates_df,
        output,
        interval,
        lambda batch_df, _: _applicants_table(batch_df.sparkSession, output).upsert(
            batch_df
        ),
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    return _applicants_table(spark, output).read(_SCHEMA)


def _applicants_table(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/applicants", APPLICANT_KEY)
