"""Ingest the feed into an applications table, keeping the earliest delivery of each id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.credit.deliveries import DELIVERY_ORDER
from riskloom.credit.schema import FEED_SCHEMA, ID_COL
from riskloom.functions.sql import column_list
from riskloom.operators.columns import aggregate
from riskloom.sources.change_log import ChangeLog
from riskloom.streaming.feed import for_each_batch


def start(feed: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that upserts the earliest delivery seen so far for each id in a micro-batch.

    The earliest delivery is a streaming aggregate held in the state store, so batches never read the target table,
    and deliveries for a hot id are partially aggregated before the shuffle.
    """
    earliest_agg = {
        "delivery": f"min_by(struct({column_list(feed.columns)}), struct({column_list(DELIVERY_ORDER)}))"
    }
    changes = aggregate(feed, [ID_COL], earliest_agg).select("delivery.*")
    return for_each_batch(
        changes,
        output,
        interval,
        lambda batch_df, _: _applications_table(batch_df.sparkSession, output).upsert(
            batch_df
        ),
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    return _applications_table(spark, output).read(FEED_SCHEMA)


def _applications_table(spark: SparkSession, output: str) -> ChangeLog:
    return ChangeLog(spark, f"{output}/applications", [ID_COL])
