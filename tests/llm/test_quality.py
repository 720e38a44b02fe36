import random
import re
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.quality import assess_quality, chi_squared
from riskloom.llm.quality.mcd import MinCovDet
from riskloom.llm.quality.statistics import compute_text_statistics
from tests.llm.corpora import (
    documents,
    generate_text,
    row_counts,
    read_texts,
    split_words,
)
from tests.support import to_pandas, load, physical_plan, make_df

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def reference_counts(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_counts_and_base_rules_are_exact(spark, corpus_dir):
    expected_counts = [
        (doc_id, *reference_counts(text)) for doc_id, text in read_texts(corpus_dir)
    ]
    result = queries.quality_verdicts(spark, corpus_dir)
    assert not re.search("Python|Arrow|Pandas", physical_plan(result))
    actual = result.collect()
    assert Counter(row[:7] for row in actual) == Counter(
        (*row, row[1] < 50 or 2 * row[5] > row[1]) for row in expected_counts
    )
    assert all(
        row["kept"] is False and row["distance"] is None
        for row in actual
        if row["base_failed"]
    )


def test_repetition_counts_match_reference_on_random_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(["a", "b ", " ", "\n", "\r", "é#", "a "], k=length % 60))
        for length in range(400)
    ]
    actual = row_counts(
        compute_text_statistics(documents(spark, enumerate(texts))).select(
            "doc_id", *COUNT_COLUMNS
        )
    )
    assert actual == Counter(
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    )


def test_chi_squared_quantiles_match_tabulated_values():
    assert [
        chi_squared.quantile(0.95, 1),
        chi_squared.quantile(0.999, 5),
    ] == pytest.approx([3.8415, 20.515], abs=1e-3)


def test_mcd_is_robust_to_20_percent_outliers_and_converges_to_fixed_point(spark):
    rng = np.random.default_rng(1)
    covariance = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 0.25]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], covariance, 4000),
            rng.normal([4, -1, 3], 0.3, (1000, 3)),
        ]
    )
    points_df = make_df(
        spark,
        cohort=[1] * 5000 + [2] * 9,
        point=[*points.tolist(), *[[5.0, 5.0, 5.0]] * 9],
    )
    contaminated_fit, constant_fit = sorted(
        MinCovDet([0.01] * 3).fit(points_df).table.collect()
    )

    offsets = points - contaminated_fit["centre"]
    precision = np.reshape(contaminated_fit["precision"], (3, 3))
    support_indices = np.argsort(np.einsum("ni,ij,nj->n", offsets, precision, offsets))[
        :3750
    ]
    assert support_indices.max() < 4000 and contaminated_fit["centre"] == pytest.approx(
        points[support_indices].mean(axis=0), abs=0.02
    )
    scatter = np.linalg.inv(precision)
    assert scatter / scatter[0, 0] == pytest.approx(covariance, abs=0.06)
    assert contaminated_fit["log_det"] == pytest.approx(np.linalg.slogdet(scatter)[1])
    assert constant_fit["centre"] == pytest.approx([5, 5, 5]) and constant_fit[
        "precision"
    ][0] == pytest.approx(1e4)


def brute_force_mcd(
    points: np.ndarray, min_std: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariance of the 75% subset of points with the smallest covariance determinant."""
    consistency_factor = 0.75 / chi_squared.cdf(chi_squared.quantile(0.75, 2), 4)
    subsets = points[
        np.array(list(combinations(range(len(points)), len(points) * 3 // 4)))
    ]
    offsets = subsets - subsets.mean(axis=1, keepdims=True)
    scatters = consistency_factor * offsets.mT @ offsets / subsets.shape[
        1
    ] + min_std**2 * np.eye(2)
    best = np.linalg.det(scatters).argmin()
    return subsets[best].mean(axis=0), scatters[best]


def test_small_cohorts_match_brute_force_mcd_shrunk_toward_parent_cohort(spark):
    rng = np.random.default_rng(2)
    cohorts = {
        1: np.vstack([rng.normal(0, 1, (9, 2)), [[40, 5], [-30, 35], [-5, -50]]]),
        2: np.vstack([rng.normal(1, 1, (6, 2)), [[25, -45], [-45, -20]]]),
    }
    all_points = np.vstack(list(cohorts.values()))
    points_df = make_df(
        spark,
        circles=[[0, cohort_id] for cohort_id in cohorts for _ in cohorts[cohort_id]],
        point=list(all_points),
    )
    parent_centre, parent_scatter = brute_force_mcd(all_points, 0.01)
    actual = (
        MinCovDet([0.01] * 2)
        .fit_nested(points_df, depth=2, prior_rows=5)
        .table.collect()
    )
    assert sorted(row["cohort"] for row in actual) == [1, 2]
    for cohort_id, centre, precision in actual:
        cohort_centre, cohort_scatter = brute_force_mcd(cohorts[cohort_id], 0.01)
        weight = len(cohorts[cohort_id]) / (len(cohorts[cohort_id]) + 5)
        delta = cohort_centre - parent_centre
        scatter = (
            weight * cohort_scatter
            + (1 - weight) * parent_scatter
            + weight * (1 - weight) * np.outer(delta, delta)
        )
        assert centre == pytest.approx(parent_centre + weight * delta)
        assert precision == pytest.approx(np.linalg.inv(scatter).ravel())


def test_outliers_are_detected_relative_to_their_cohort(spark, as_if_huge):
    def generate_tabular_text(seed: int) -> str:
        return generate_text(seed, 200).replace(" ", "| ")

    rows = [(seed, generate_text(seed, 200), "north", "web") for seed in range(300)]
    rows += [
        (seed, generate_tabular_text(seed), "north", None) for seed in range(300, 360)
    ]
    rows += [
        (1000, generate_tabular_text(1), "north", "web"),
        (1001, generate_text(2, 200).upper(), "north", "web"),
    ]
    rows += [
        (1002, generate_tabular_text(3), "north", "tiny source"),
        (1003, generate_text(4, 200), "tiny language", None),
    ]
    verdicts = to_pandas(assess_quality(documents(spark, rows)), "doc_id")
    assert not verdicts["base_failed"].any() and verdicts.query(
        "not kept"
    ).index.tolist() == [1000, 1001, 1002]


def test_verdicts_agree_with_quality_labels(spark, medium_dir):
    verdicts = to_pandas(queries.quality_verdicts(spark, medium_dir), "doc_id").query(
        "not base_failed"
    )
    keep_rate = (
        verdicts.join(load(medium_dir, "labels").set_index("doc_id"), how="inner")
        .groupby("quality")["kept"]
        .mean()
    )
    assert keep_rate[1] >= 0.97 and keep_rate[0] <= 0.1
