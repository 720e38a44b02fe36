import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.periodic_runs import RepetitionThresholds, find_runs
from riskloom.sources.tables import read_table
from tests.llm.corpora import documents, generate_text, read_texts, split_words
from tests.support import physical_plan


def brute_force_runs(
    words: list[str], thresholds: RepetitionThresholds = RepetitionThresholds()
) -> list[tuple[int, int, int]]:
    word_ids = np.unique(np.array(words, object), return_inverse=True)[1].astype(
        np.int32
    )
    period_by_span = {}
    for period in range(1, len(words) // thresholds.min_repeats + 1):
        is_match = np.concatenate(
            [[False], word_ids[period:] == word_ids[:-period], [False]]
        )
        spans = np.flatnonzero(is_match[1:] != is_match[:-1]).reshape(-1, 2) + [
            0,
            period,
        ]
        for start, end in spans[
            np.diff(spans)[:, 0] >= thresholds.least_length(period)
        ].tolist():
            period_by_span.setdefault((start, end - start), period)
    return sorted(
        ((*span, period) for span, period in period_by_span.items()),
        key=lambda run: (run[0], run[2]),
    )


def collapse_runs(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped_positions = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    return " ".join(
        word for pos, word in enumerate(words) if pos not in dropped_positions
    )


def assert_equal_to_brute_force(
    docs, rows, thresholds: RepetitionThresholds = RepetitionThresholds()
) -> None:
    expected = Counter()
    for doc_id, text in rows:
        runs = brute_force_runs(words := split_words(text), thresholds)
        expected[doc_id, len(words), tuple(runs), collapse_runs(words, runs)] += 1
    actual = find_runs(docs, thresholds).collect()
    assert (
        Counter(
            (row.doc_id, row.n_words, tuple(map(tuple, row.runs)), row.text)
            for row in actual
        )
        == expected
    )


def generate_nested_repeats(rng: random.Random, depth: int) -> list[str]:
    if not depth:
        return rng.choices("abA", k=rng.randint(1, 3))
    return [
        word
        for _ in range(rng.randint(1, 3))
        for word in generate_nested_repeats(rng, depth - 1) * rng.randint(1, 5)
    ]


def test_runs_in_corpus_match_brute_force(spark, corpus_dir):
    assert_equal_to_brute_force(
        read_table(spark, corpus_dir, "documents"), read_texts(corpus_dir)
    )


@pytest.mark.parametrize(
    "repetition",
    [RepetitionThresholds(), RepetitionThresholds(2, 2), RepetitionThresholds(30, 3)],
    ids=str,
)
def test_finds_nested_and_overlapping_runs_with_small_vocabulary(spark, repetition):
    rng = random.Random(11)
    texts = [" ".join(generate_nested_repeats(rng, i % 4)) for i in range(300)]
    texts.append(" ".join(str(pos.bit_count() % 2) for pos in range(4096)))
    rows = list(enumerate(texts))
    assert_equal_to_brute_force(documents(spark, rows), rows, repetition)


def test_minimum_run_length_is_exact_in_every_period_band(spark):
    periods = [1, 2, 5, 6, 18, 19, 57, 58, 174, 175, 600]
    cases = [
        (period, RepetitionThresholds().least_length(period) - shortfall)
        for period in periods
        for shortfall in (0, 1)
    ]
    rows = enumerate(
        " ".join(f"w{pos % period}" for pos in range(length))
        for period, length in cases
    )
    actual = {
        row.doc_id: list(map(tuple, row.runs))
        for row in find_runs(documents(spark, rows)).collect()
    }
    assert actual == {
        doc_id: [] if doc_id % 2 else [(0, length, period)]
        for doc_id, (period, length) in enumerate(cases)
    }


def test_runs_do_not_cross_document_boundaries(spark):
    assert not any(
        row.runs
        for row in find_runs(documents(spark, [(1, "a a a a a")] * 50)).collect()
    )


def test_long_run_collapses_to_one_period_without_hash_partitioning(spark):
    runs_df = find_runs(
        documents(
            spark,
            [(1, "ha " * 300_000), (2, "go " + (generate_text(1, 9_000) + " ") * 5)],
        )
    )
    assert "hashpartitioning" not in physical_plan(runs_df)
    short_period_row, long_period_row = sorted(runs_df.collect())
    assert (short_period_row.runs, short_period_row.text) == ([(0, 300_000, 1)], "ha")
    assert (1, 45_000, 9_000) in long_period_row.runs and len(
        long_period_row.text.split()
    ) <= 9_001


def test_rejects_min_repeats_of_one():
    with pytest.raises(ValueError):
        RepetitionThresholds(min_repeats=1)
