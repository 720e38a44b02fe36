"""Default counts per category, with their smoothed mean and weight of evidence."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from riskloom.credit.schema import CATEGORICAL_COLS, IS_LABELLED, LABEL_COL
from riskloom.functions.evidence import LabelCounts
from riskloom.operators.categories import level_of
from riskloom.operators.columns import (
    unpivot_columns,
    create_local_df,
    column_name_expr,
    with_columns,
)
from riskloom.operators.target_encoding import SMOOTHED_MEAN, WOE
from riskloom.runtime import checkpoint
from riskloom.sources.tables import load_table
from riskloom.streaming.feed import for_each_batch
from riskloom.streaming.first_deliveries import SIGN_COL, first_delivery_changes
from riskloom.streaming.totals import add_to_totals

_INPUT_COLUMNS = (LABEL_COL, *CATEGORICAL_COLS)
_SCHEMA = "column_name string, category string, n_labelled bigint, n_defaults bigint, smoothed_mean double, woe double"


def start(feed: DataFrame, output: str, interval: str | None = None) -> StreamingQuery:
    """Start a query that counts each application once, using its earliest labelled delivery.

    If that delivery arrives out of order, the counts from the delivery it supersedes are retracted.
    """

    def process_batch(changes: DataFrame, batch_id: int) -> None:
        add_to_totals(
            _compute_increments(changes),
            ["column_name", "category"],
            f"{output}/encodings",
            batch_id,
            _compute_encodings,
        )

    return for_each_batch(
        first_delivery_changes(feed.where(IS_LABELLED), _INPUT_COLUMNS),
        output,
        interval,
        process_batch,
    )


def read(spark: SparkSession, output: str) -> DataFrame:
    stored_table = load_table(spark, f"{output}/encodings")
    return stored_table.rows if stored_table else create_local_df(spark, [], _SCHEMA)


def _compute_increments(changes: DataFrame) -> DataFrame:
    return unpivot_columns(
        changes, map(level_of, CATEGORICAL_COLS), "string", [SIGN_COL, LABEL_COL]
    ).selectExpr(
        f"{column_name_expr(CATEGORICAL_COLS)} AS column_name",
        "value AS category",
        f"{SIGN_COL} AS n_labelled",
        f"{SIGN_COL} * {LABEL_COL} AS n_defaults",
    )


def _compute_encodings(totals: DataFrame) -> DataFrame:
    counts_df = checkpoint(totals.where("n_labelled > 0"))
    global_sums = (
        counts_df.where(f"column_name = '{CATEGORICAL_COLS[0]}'")
        .selectExpr("sum(n_labelled)", "sum(n_defaults)")
        .first()
    )
    category_counts = LabelCounts("n_labelled", "n_defaults")
    global_counts = LabelCounts(*(f"{count}L" for count in global_sums))
    return with_columns(
        counts_df,
        {
            name: encode(category_counts, global_counts)
            for name, encode in (SMOOTHED_MEAN | WOE).items()
        },
    )
