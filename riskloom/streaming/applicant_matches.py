"""Daily counts of deliveries from known applicants, with those applicants' mean historical default rate."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast
from pyspark.sql.streaming import StreamingQuery

from riskloom.credit.applicants import (
    APPLICANT_KEY,
    HAS_APPLICANT_KEY,
    with_applicant_key,
)
from riskloom.credit.deliveries import DELIVERY_ID
from riskloom.credit.schema import LABEL_COL
from riskloom.functions import evidence
from riskloom.functions.evidence import LabelCounts
from riskloom.functions.rowwise import ratio
from riskloom.operators.columns import aggregate, create_local_df, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.runtime import new_scratch_dir
from riskloom.sources.change_log import ChangeLog
from riskloom.sources.tables import load_table
from riskloom.streaming.feed import for_each_batch, without_repeats
from riskloom.streaming.totals import add_to_totals

_UTC_DAY = "date_from_unix_date(int(floor(unix_seconds(sent_at) / 86400)))"
_SCHEMA = "sent_day date, n_deliveries bigint, n_known bigint, n_matched bigint, mean_user_target double"


def start(
    feed: DataFrame, applications: DataFrame, output: str, interval: str | None = None
) -> StreamingQuery:
    """Start a query that counts deduplicated deliveries by UTC send date, skipping rows with a null ``sent_at``.

    A delivery is *known* if its applicant appears in ``applications``, and *matched* if the applicant has a default
    rate there, which requires at least two labelled applications.
    """
    rate_aggs = {
        "rate": evidence.positive_rate(
            LabelCounts(*evidence.fold_count_aggregates(LABEL_COL))
        ),
        "known": "true",
    }
    lookup_applicants = _make_applicant_lookup(
        aggregate(
            with_applicant_key(applications).where(HAS_APPLICANT_KEY),
            APPLICANT_KEY,
            rate_aggs,
        )
    )
    sent_df = with_applicant_key(feed.where("sent_at IS NOT NULL"))
    dated_df = sent_df.selectExpr(
        DELIVERY_ID, f"{_UTC_DAY} AS sent_day", *APPLICANT_KEY
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        delivery_counts = batch_df.groupBy("sent_day", *APPLICANT_KEY).count()
        increments = delivery_counts.join(
            lookup_applicants(batch_df), list(APPLICANT_KEY), "left"
        ).selectExpr(
            "sent_day",
            "count AS n_deliveries",
            "IF(known, count, 0) AS n_known",
            "IF(rate IS NULL, 0, count) AS n_matched",
            "coalesce(rate * count, 0D) AS rate_sum",
        )
        mean_exprs = {"mean_user_target": ratio("rate_sum", "n_matched")}
        add_to_totals(
            increments,
            ["sent_day"],
            f"{output}/days",
            batch_id,
            lambda daily_totals: with_columns(daily_totals, mean_exprs),
        )

    return for_each_batch(
        without_repeats(dated_df, [DELIVERY_ID]), output, interval, process_batch
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    stored_table = load_table(spark, f"{output}/days")
    return (
        stored_table.rows.drop("rate_sum")
        if stored_table
        else create_local_df(spark, [], _SCHEMA)
    )


def _make_applicant_lookup(
    applicants_df: DataFrame,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that provides the applicant rows to join to a micro-batch.

    If the table is too large to broadcast, each batch reads only the partitions matching its keys.
    """
    lookup = LookupTable.of(applicants_df)
    if lookup.small:
        return lambda batch_df: broadcast(lookup.table)
    change_log = ChangeLog(
        applicants_df.sparkSession,
        new_scratch_dir(applicants_df.sparkSession, "applicants"),
        APPLICANT_KEY,
    )
    change_log.insert_new(lookup.table)
    return change_log.matching
