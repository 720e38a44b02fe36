"""Diagnostics that need no trained model: a baseline risk ranking and a target leakage audit."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from riskloom.credit.applicants import (
    APPLICANT_KEY,
    DEFAULT_RATE_COL,
    with_applicant_key,
)
from riskloom.credit.label_features import label_counts, label_features
from riskloom.credit.neighbors import COORDINATES, NEIGHBORS, neighbor_feature
from riskloom.credit.schema import EXTERNAL_SCORE_COLS, ID_COL, IS_LABELLED, LABEL_COL
from riskloom.credit.validation import build_stratified_folds
from riskloom.functions.rowwise import row_mean
from riskloom.functions.sql import Sql, literal
from riskloom.operators.auc import exact_auc, overall_auc
from riskloom.operators.columns import (
    aggregate,
    unpivot_columns,
    create_local_df,
    with_columns,
)
from riskloom.operators.joins import LookupTable
from riskloom.operators.neighbors import Neighborhood, neighbor_label_means
from riskloom.operators.ranking import top_n_rows
from riskloom.operators.splits import FOLD_COL
from riskloom.operators.target_encoding import TARGET_ENCODED, LabelTallies
from riskloom.runtime import run_concurrently

ORGANIZATION_COL = "organization_type"
NEUTRAL_SCORE = 0.5


def get_highest_risk_applications(
    applications: DataFrame, count: int = 100
) -> DataFrame:
    """Return the unlabelled applications with the highest baseline ``risk``, along with the baseline's AUC.

    The risk is the organization's smoothed default rate multiplied by (1 - mean external score).
    ``n_applications`` counts the applicant's rows, and ``baseline_auc`` is the risk's AUC on all labelled rows.
    """
    encoded_df = LabelTallies.fit(
        applications, [ORGANIZATION_COL], LABEL_COL
    ).transform(applications, TARGET_ENCODED)
    mean_score = f"coalesce({row_mean(EXTERNAL_SCORE_COLS)}, {literal(NEUTRAL_SCORE)})"
    scored_df = with_columns(
        with_applicant_key(encoded_df),
        {"risk": f"(1 - {mean_score}) * {ORGANIZATION_COL}_target_encoded"},
    )
    candidates_df = scored_df.where(f"NOT {IS_LABELLED} AND risk IS NOT NULL").select(
        ID_COL, "risk", *APPLICANT_KEY
    )
    top_risk_lookup, auc = run_concurrently(
        applications.sparkSession,
        lambda: LookupTable.of(
            top_n_rows(candidates_df, [desc("risk"), ID_COL], count)
        ),
        lambda: overall_auc(scored_df, "risk", LABEL_COL),
    )
    matched_df = top_risk_lookup.attach(
        with_applicant_key(applications).select(*APPLICANT_KEY), APPLICANT_KEY, "inner"
    )
    application_counts_df = aggregate(
        matched_df, [ID_COL], {"n_applications": "count(*)"}
    )
    return top_risk_lookup.table.join(application_counts_df, ID_COL, "left").selectExpr(
        ID_COL,
        "place",
        "risk",
        "n_applications",
        f"double({literal(auc)}) AS baseline_auc",
    )


def audit_target_leakage(applications: DataFrame) -> DataFrame:
    """Compare the AUC of three label-based features computed with and without the row's own label."""
    group_features = (DEFAULT_RATE_COL, f"{ORGANIZATION_COL}_smoothed_mean")

    def audit_group_features() -> list[tuple]:
        counts_df = label_counts(
            applications, [ORGANIZATION_COL], build_stratified_folds(applications)
        )
        leaky_df = (
            label_features([ORGANIZATION_COL])
            .add_to(counts_df)
            .withColumnsRenamed({name: f"plain_{name}" for name in group_features})
        )
        variants_df = label_features(
            [ORGANIZATION_COL], hidden_folds=[FOLD_COL]
        ).add_to(leaky_df)
        return _compare_feature_variants(
            variants_df, {name: (f"plain_{name}", name) for name in group_features}
        )

    def audit_neighbor_feature() -> list[tuple]:
        variants = {
            "plain": Neighborhood(NEIGHBORS),
            "safe": Neighborhood(NEIGHBORS, include_self=False),
        }
        means_df = neighbor_label_means(
            applications, ID_COL, COORDINATES, LABEL_COL, variants
        )
        labelled_df = means_df.join(applications.select(ID_COL, LABEL_COL), ID_COL)
        return _compare_feature_variants(
            labelled_df, {neighbor_feature(NEIGHBORS): ("plain", "safe")}
        )

    group_results, neighbor_results = run_concurrently(
        applications.sparkSession, audit_group_features, audit_neighbor_feature
    )
    schema = "feature_name string, n_rows bigint, auc_plain double, auc_safe double"
    return create_local_df(
        applications.sparkSession, group_results + neighbor_results, schema
    )


def _compare_feature_variants(
    df: DataFrame, variants: dict[str, tuple[Sql, Sql]]
) -> list[tuple]:
    unpivoted_df = unpivot_columns(
        df.where(IS_LABELLED),
        (expr for pair in variants.values() for expr in pair),
        "double",
        [LABEL_COL],
    )
    auc_rows = exact_auc(
        unpivoted_df, ["column_no"], "round(value, 9)", LABEL_COL
    ).collect()
    row_counts = {row["column_no"]: row["n_rows"] for row in auc_rows}
    aucs = {row["column_no"]: row["auc"] for row in auc_rows}
    return [
        (name, row_counts.get(2 * i, 0), aucs.get(2 * i), aucs.get(2 * i + 1))
        for i, name in enumerate(variants)
    ]
