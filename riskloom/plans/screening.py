"""Feature screening for raw and side features: remove infinities, clip near-overflow columns and rank the features."""

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.credit.schema import (
    LABEL_COL,
    get_model_feature_cols,
    get_numeric_feature_cols,
)
from riskloom.credit.side_features import MAX_SIDE_COLUMNS, attach_all_files
from riskloom.operators.columns import create_local_df, column_name_expr, with_columns
from riskloom.operators.information import most_informative
from riskloom.operators.neighbor_information import knn_mutual_information
from riskloom.operators.outliers import (
    clip_extreme_columns,
    clip_to_bounds,
    compute_clip_bounds,
)
from riskloom.operators.profile import summarize
from riskloom.operators.ranking import top_n_rows
from riskloom.runtime import run_concurrently, stage
from riskloom.sources.tables import save_table

logger = logging.getLogger(__name__)

NUM_SELECTED_FEATURES = 20

_REPORT_SCHEMA = (
    "column_name string, is_extreme boolean, n_values bigint, min_value double, max_value double, "
    "score double, place int, selected boolean"
)


def screen_features(
    applications_df: DataFrame,
    side_features_df: DataFrame,
    output_path: str,
    count: int = NUM_SELECTED_FEATURES,
    max_side_columns: int = MAX_SIDE_COLUMNS,
) -> DataFrame:
    """Join every side file to the applications, clean all numeric features, and select the top ``count``.

    Writes the ``cleaned`` table, with key, label and string columns unchanged, and writes and returns the ``report``:
    one row per feature with its min/max after cleaning, its mutual information with the label and its rank (``place``).
    If there are no labelled rows, no feature is ranked or selected.
    """
    spark = applications_df.sparkSession
    joined_df, display_names = attach_all_files(
        applications_df, side_features_df, max_side_columns
    )
    staged_df = stage(joined_df)
    feature_cols = get_numeric_feature_cols(joined_df)
    bounds = compute_clip_bounds(staged_df, feature_cols)
    cleaned_df = save_table(
        clip_to_bounds(staged_df, feature_cols, bounds),
        f"{output_path}/cleaned",
        notes={"titles": display_names},
    ).rows
    summaries, ranks = run_concurrently(
        spark, lambda: summarize(cleaned_df, feature_cols), lambda: _ranks(cleaned_df)
    )

    selected_cols = [name for name, (_, rank) in ranks.items() if rank <= count]
    logger.info(
        "Clipped columns: %s", [display_names.get(name, name) for name in bounds]
    )
    logger.info(
        "Selected features: %s",
        [display_names.get(name, name) for name in selected_cols],
    )
    rows = []
    for name, summary in summaries.items():
        stats = (summary.count, summary.low, summary.high)
        score_and_rank = ranks.get(name, (None, None))
        rows.append(
            (
                display_names.get(name, name),
                name in bounds,
                *stats,
                *score_and_rank,
                name in selected_cols,
            )
        )
    return save_table(
        create_local_df(spark, rows, _REPORT_SCHEMA).coalesce(1),
        f"{output_path}/report",
    ).rows


def _ranks(df: DataFrame) -> Mapping[str, tuple[float, int]]:
    feature_cols = get_numeric_feature_cols(df)
    return {
        name: (score, rank)
        for name, rank, score in most_informative(
            df, feature_cols, LABEL_COL, len(feature_cols)
        ).collect()
    }


def rank_by_knn_mutual_information(
    features_df: DataFrame, output_path: str, count: int = NUM_SELECTED_FEATURES
) -> DataFrame:
    """Rank all features by ``knn_mutual_information`` after clipping near-overflow columns.

    Writes and returns ``(column_name, score, place, selected)``. Ties at 9 decimal places are broken by column order.
    """
    feature_cols = get_model_feature_cols(features_df)
    scores_df = knn_mutual_information(
        clip_extreme_columns(features_df, feature_cols), feature_cols, LABEL_COL
    )
    ranked_df = top_n_rows(
        with_columns(scores_df, {"score": "round(score, 9)"}),
        [desc("score"), "column_no"],
        len(feature_cols),
    )
    select_exprs = (
        f"{column_name_expr(feature_cols)} AS column_name",
        "score",
        "place",
        f"place <= {count} AS selected",
    )
    report_df = save_table(ranked_df.selectExpr(*select_exprs), output_path).rows
    selected_rows = sorted(
        report_df.where("selected").select("place", "column_name").collect()
    )
    logger.info("Selected features: %s", ", ".join(name for _, name in selected_rows))
    return report_df
