"""Record linkage across one applicant's applications, and applicant history features.

The data has no applicant id. However, all day offsets are relative to the application date, so their
differences are constant across a person's applications. Three such differences, gender and education form the
*applicant key*. A row with a null in any of the five columns has no key and is never grouped with other rows.
"""

import logging
from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from riskloom.credit.schema import CLEAN_DAYS_EMPLOYED, ID_COL, IS_LABELLED, LABEL_COL
from riskloom.functions import evidence
from riskloom.functions.days import month_in_year
from riskloom.functions.evidence import LabelCounts
from riskloom.functions.rowwise import ratio
from riskloom.functions.sql import Sql, all_not_null, typed_array
from riskloom.operators.categories import LabelEncoder
from riskloom.operators.columns import select_columns, with_columns
from riskloom.operators.groups import GroupStatistics, with_group_statistics
from riskloom.operators.splits import FOLD_COL
from riskloom.runtime import run_concurrently

logger = logging.getLogger(__name__)

DAY_DIFF_FEATURES = {
    "days_birth_m_days_registration": "days_birth - days_registration",
    "days_registration_m_days_id_publish": "days_registration - days_id_publish",
    "days_id_publish_m_days_employed": f"days_id_publish - {CLEAN_DAYS_EMPLOYED}",
}
APPLICANT_KEY = (*DAY_DIFF_FEATURES, "code_gender", "name_education_type")
HAS_APPLICANT_KEY = all_not_null(APPLICANT_KEY)

DEFAULT_RATE_COL = "user_target_mean"
APPLICANT_LABEL_COUNTS_COL = "applicant_tally"


def with_applicant_key(applications: DataFrame) -> DataFrame:
    """Add the day-difference columns of ``APPLICANT_KEY``. Adding 0 casts them to double and normalizes -0."""
    return with_columns(
        applications,
        {name: f"{diff_expr} + 0D" for name, diff_expr in DAY_DIFF_FEATURES.items()},
    )


@dataclass(frozen=True)
class HistoryFeatures:
    """Application-level feature expressions and the per-applicant aggregates they depend on.

    Combine instances with ``|``. The table is shuffled only once, however many are combined.
    """

    formulas: Mapping[str, Sql]
    statistics: GroupStatistics = field(default_factory=GroupStatistics)

    def __or__(self, other: Self) -> Self:
        return type(self)(
            {**self.formulas, **other.formulas}, self.statistics | other.statistics
        )

    def add_to(self, applications: DataFrame) -> DataFrame:
        """Add the day-difference columns and the features. Each applicant's applications are ordered by id."""
        keyed_df = with_applicant_key(applications)
        stats_df = with_group_statistics(
            keyed_df, APPLICANT_KEY, ID_COL, self.statistics
        )
        return select_columns(
            with_columns(stats_df, self.formulas),
            dict.fromkeys([*keyed_df.columns, *self.formulas]),
        )


def _min_max_aggregates(**exprs: Sql) -> dict[str, Sql]:
    return {
        f"_{agg}_{name}": f"{agg}({expr})"
        for name, expr in exprs.items()
        for agg in ("min", "max")
    }


def _range(name: str) -> Sql:
    return f"double(_max_{name} - _min_{name})"


def _relative_range(name: str) -> Sql:
    return ratio(_range(name), f"_min_{name}")


_DEBT_TO_INCOME = ratio("amt_credit", "amt_income_total")
_CREDIT_UTILIZATION = ratio("amt_credit", "amt_goods_price")
_APPLICATION_MONTH = month_in_year("days_registration")

AMOUNT_CHANGE_FEATURES = HistoryFeatures(
    {
        "debt_to_income_ratio": _DEBT_TO_INCOME,
        "credit_utilization": _CREDIT_UTILIZATION,
        "user_max_credit_amount": "_max_credit",
        "user_min_credit_amount": "_min_credit",
        "credit_limit_utilization": ratio("amt_credit", "_max_credit"),
        "user_credit_score_change": _range("score"),
        "user_debt_to_income_ratio_change": _range("burden"),
        "user_credit_utilization_change": _range("utilization"),
        "user_credit_amount_change": _relative_range("credit"),
        "user_income_change": _relative_range("income"),
        "user_collateral_value_change": _relative_range("goods"),
    },
    GroupStatistics(
        _min_max_aggregates(
            credit="amt_credit",
            income="amt_income_total",
            goods="amt_goods_price",
            score="ext_source_1",
            burden=_DEBT_TO_INCOME,
            utilization=_CREDIT_UTILIZATION,
        )
    ),
)

TIMING_FEATURES = HistoryFeatures(
    {
        "user_max_concurrent_loans": "_applications",
        "user_payment_history_improvement": "_applications - 1",
        "user_days_difference": _range("day"),
        "user_application_frequency": ratio("_applications", _range("day")),
        "user_avg_time_between_applications": ratio(
            _range("day"), "greatest(_applications - 1, 1)"
        ),
        "user_employment_duration_change": _range("job"),
    },
    GroupStatistics(
        {
            "_applications": "count(*)",
            **_min_max_aggregates(day="days_registration", job="days_employed"),
        }
    ),
)

SEQUENCE_FEATURES = HistoryFeatures(
    {
        "user_previous_applications_count": "_position - 1",
        "dup_count": "_position",
        "user_credit_limit_utilization_trend": (
            f"IF(_applications = 1, 0D, {ratio('_last_credit - _first_credit', '_max_credit')})"
        ),
    },
    GroupStatistics(
        {
            "_applications": "count(*)",
            "_first_credit": f"min_by(amt_credit, {ID_COL})",
            "_last_credit": f"max_by(amt_credit, {ID_COL})",
            "_max_credit": "max(amt_credit)",
        },
        position="_position",
    ),
)

DIVERSITY_FEATURES = HistoryFeatures(
    {
        "application_month": _APPLICATION_MONTH,
        "user_employment_stability": "_organizations",
        "user_loan_purpose_diversity": "_contract_types",
        "user_seasonal_application_pattern": "_months",
    },
    GroupStatistics(
        distinct_counts={
            "_organizations": "organization_type",
            "_contract_types": "name_contract_type",
            "_months": _APPLICATION_MONTH,
        }
    ),
)

# Target leakage: this includes the row's own label, so it inflates validation scores.
REPAYMENT_FEATURES = HistoryFeatures(
    {DEFAULT_RATE_COL: evidence.positive_rate(LabelCounts("_labelled", "_defaults"))},
    GroupStatistics(
        dict(
            zip(
                ("_labelled", "_defaults"),
                evidence.fold_count_aggregates(LABEL_COL),
                strict=True,
            )
        )
    ),
)

ALL_HISTORY_FEATURES = (
    AMOUNT_CHANGE_FEATURES
    | TIMING_FEATURES
    | SEQUENCE_FEATURES
    | DIVERSITY_FEATURES
    | REPAYMENT_FEATURES
)

# Counts of rows with a non-null applicant default rate.
COVERAGE_AGGREGATES = {
    "labelled": f"count_if({DEFAULT_RATE_COL} IS NOT NULL AND {IS_LABELLED})",
    "unlabelled": f"count_if({DEFAULT_RATE_COL} IS NOT NULL AND NOT {IS_LABELLED})",
}

# Application columns required to compute all history features.
HISTORY_INPUT_COLS = (
    ID_COL,
    LABEL_COL,
    "name_contract_type",
    "code_gender",
    "name_education_type",
    "organization_type",
    "amt_income_total",
    "amt_credit",
    "amt_goods_price",
    "ext_source_1",
    "days_birth",
    "days_employed",
    "days_registration",
    "days_id_publish",
)


def build_label_count_features(n_folds: int) -> HistoryFeatures:
    """Build each applicant's label counts per ``fold``, used to derive leakage-free default rates for training."""
    count_exprs = {
        f"_count_{i}": expr
        for i, expr in enumerate(
            evidence.fold_count_aggregates(LABEL_COL, FOLD_COL, n_folds)
        )
    }
    return HistoryFeatures(
        {APPLICANT_LABEL_COUNTS_COL: typed_array(count_exprs, "bigint")},
        GroupStatistics(count_exprs),
    )


def encode_contract_type(applications: DataFrame, encoder: LabelEncoder) -> DataFrame:
    return encoder.transform(applications, suffix="encoded")


def fit_contract_type_encoder(applications: DataFrame) -> LabelEncoder:
    """Fit the label encoder for ``name_contract_type_encoded``. Null contract types stay null."""
    return LabelEncoder.fit(applications, ["name_contract_type"], missing=None)


def with_applicant_features(
    applications: DataFrame, history_features: HistoryFeatures = ALL_HISTORY_FEATURES
) -> DataFrame:
    """Add the given history features (all by default) and the label-encoded contract type."""
    features_df, encoder = run_concurrently(
        applications.sparkSession,
        lambda: history_features.add_to(applications),
        lambda: fit_contract_type_encoder(applications),
    )
    return encode_contract_type(features_df, encoder)


def log_coverage(metrics: Mapping[str, int]) -> None:
    """Log the computed ``COVERAGE_AGGREGATES`` metrics."""
    logger.info(
        "%d labelled and %d unlabelled rows have a %s",
        *(metrics[name] for name in COVERAGE_AGGREGATES),
        DEFAULT_RATE_COL,
    )


def report_coverage(features_df: DataFrame) -> tuple[int, int]:
    """Compute, log and return ``COVERAGE_AGGREGATES`` for a DataFrame that is not about to be written."""
    metrics = features_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in COVERAGE_AGGREGATES.items())
    ).first()
    log_coverage(metrics.asDict())
    return tuple(metrics)
