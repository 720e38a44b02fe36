"""Document quality filter: keep documents that pass two fixed rules and are not outliers within their cohort."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, literal
from riskloom.llm.quality import chi_squared
from riskloom.llm.quality.mcd import MinCovDet
from riskloom.llm.quality.statistics import compute_text_statistics
from riskloom.runtime import stage

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50


class QualitySignal(NamedTuple):
    """A transformed text statistic and its standard deviation floor, below which differences are treated as noise."""

    formula: Sql
    floor: float


# Log and arcsine square root transforms make lengths and proportions approximately normal.
QUALITY_SIGNALS = (
    QualitySignal("ln(word_chars / n_words)", 0.05),
    QualitySignal("asin(sqrt(n_symbols / word_chars))", 0.04),
    QualitySignal("asin(sqrt(n_capitals / word_chars))", 0.06),
    QualitySignal("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    QualitySignal("asin(sqrt(n_repeat_words / n_words))", 0.12),
)


def assess_quality(
    docs: DataFrame,
    cohort_cols: Sequence[str] = ("lang", "source"),
    confidence: float = 0.999,
    support: float = 0.75,
    prior_rows: float = 50,
) -> DataFrame:
    """Return ``doc_id``, the ``compute_text_statistics`` counts, ``base_failed``, ``kept`` and ``distance`` per row.

    A text fails the base rules if it has fewer than ``MIN_WORDS`` words (including null and empty texts) or if more
    than ``MAX_REPEATED_PERCENT`` percent of its words are repeated. Such texts are rejected and have a null distance.
    Other texts are kept unless the Mahalanobis distance of their ``QUALITY_SIGNALS`` from their cohort's MCD estimate
    exceeds the ``confidence`` quantile expected for normally distributed data.

    Cohorts group the passing rows by ``cohort_cols``, treating null as a distinct value. Each cohort's estimate is
    shrunk, with weight ``prior_rows``, toward that of its parent cohort (grouped without the last column), and so on
    up to the whole corpus. Duplicate rows are counted individually and get identical results; IDs are passed
    through.
    """
    base_failed = f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEATED_PERCENT} * n_words"
    feature_vector = f"IF({base_failed}, NULL, array({', '.join(signal.formula for signal in QUALITY_SIGNALS)}))"
    cohort_keys = [
        f"xxhash64(to_json(array({_string_cast_list(cohort_cols[:depth])})))"
        for depth in range(len(cohort_cols) + 1)
    ]
    stats = compute_text_statistics(docs, *cohort_cols)
    output_cols = [name for name in stats.columns if name not in cohort_cols]
    features = stage(
        stats.selectExpr(
            *output_cols,
            f"{feature_vector} AS point",
            f"array({', '.join(cohort_keys)}) AS circles",
        )
    )

    estimator = MinCovDet([signal.floor for signal in QUALITY_SIGNALS], support)
    estimates = estimator.fit_nested(
        features.where("point IS NOT NULL"), len(cohort_keys), prior_rows
    )
    threshold = literal(chi_squared.quantile(confidence, len(QUALITY_SIGNALS)))
    return estimates.attach(
        features, {"cohort": f"circles[{len(cohort_cols)}]"}
    ).selectExpr(
        *output_cols,
        "point IS NULL AS base_failed",
        f"coalesce({estimator.squared_distance} <= {threshold}, false) AS kept",
        f"sqrt({estimator.squared_distance}) AS distance",
    )


def _string_cast_list(col_names: Sequence[str]) -> Sql:
    return ", ".join(["''", *(f"string({ident(name)})" for name in col_names)])
