import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries
from riskloom.llm.jaccard import (
    Similarity,
    cells,
    drop_near_duplicates,
    join,
    link_counts,
    similarity_classes,
)
from riskloom.llm.jaccard.components import connected_components
from riskloom.llm.jaccard.divide_skip import (
    InvertedIndex,
    ClusterMerger,
    SharedShingleSet,
)
from riskloom.llm.jaccard.shingles import build_shingle_sets
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    run_reference_sql,
    documents,
    generate_text,
    row_counts,
    split_words,
)
from tests.support import make_df

hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


def make_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(ascii_lower(text))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, bool(words)))
    }


def meets_jaccard_threshold(left: set, right: set, percent: int) -> bool:
    return bool(left) and 100 * len(left & right) >= percent * len(left | right)


def classes_of(sets: list[set], percent: int) -> list[int]:
    """Label each set with the smallest index in its connected component, by comparing all pairs."""
    labels = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if labels[a] != labels[b] and meets_jaccard_threshold(
            sets[a], sets[b], percent
        ):
            low, high = sorted((labels[a], labels[b]))
            labels = [low if label == high else label for label in labels]
    return labels


def brute_force_dedup(rows: list[tuple], similarity: Similarity) -> Counter:
    sets = [make_shingles(text, similarity.shingle_words) for _, text in rows]
    labels = classes_of(sets, similarity.percent)
    result = Counter()
    for (doc_id, _), shingles, doc_label in zip(rows, sets, labels, strict=True):
        member_ids = [
            member_id
            for (member_id, _), label in zip(rows, labels, strict=True)
            if label == doc_label
        ]
        result[
            doc_id,
            len(shingles),
            min(
                (member_id for member_id in member_ids if member_id is not None),
                default=None,
            ),
            len(member_ids),
        ] += 1
    return result


def make_near_duplicate_corpus() -> list[tuple[int, str]]:
    """Build a corpus covering several near-duplicate patterns.

    It contains many variants close to the similarity threshold, a long chain of overlapping texts, and texts with a
    shared prefix. One third of the rows are exact duplicates.
    """
    rng = random.Random(3)

    def replace_random_words(text: str, n_edits: int) -> str:
        words = text.split()
        for _ in range(n_edits):
            words[rng.randrange(len(words))] = f"new{rng.randrange(5)}"
        return " ".join(words)

    chain_words = generate_text(2, 400).split()
    texts = [
        replace_random_words(generate_text(1, 90), rng.randint(1, 3))
        for _ in range(120)
    ]
    texts += [" ".join(chain_words[start : start + 80]) for start in range(0, 300, 5)]
    texts += [
        f"{generate_text(3, 60)} {generate_text(seed, seed % 12)}"
        for seed in range(100, 140)
    ]
    texts += [generate_text(4, 30)] * 110
    rng.shuffle(texts)
    return list(enumerate(texts))


@hypothesis_settings
@given(
    st.lists(st.text("aAbÄ \n\x00", max_size=30), min_size=2, max_size=5),
    st.integers(1, 5),
)
def test_hashed_shingles_preserve_intersection_sizes(texts, width):
    hashed_sets = [
        set(row.tolist()) for row in build_shingle_sets(pa.array(texts), width)
    ]
    reference_sets = [make_shingles(text, width) for text in texts]
    assert [len(a & b) for a in hashed_sets for b in hashed_sets] == [
        len(a & b) for a in reference_sets for b in reference_sets
    ]


@hypothesis_settings
@given(
    st.integers(0, 10**6),
    st.sampled_from([30, 60, 85, 100]),
    st.sampled_from([5, 40, 400]),
)
def test_divide_skip_matches_brute_force(seed, percent, vocab_size):
    rng = np.random.default_rng(seed)
    shingle_probs = rng.random(vocab_size) ** rng.choice([0.03, 0.1, 0.5])
    samples = [
        np.flatnonzero(np.append(rng.random(vocab_size) < shingle_probs, True)).astype(
            np.uint64
        )
        for _ in range(14)
    ]
    members = [
        SharedShingleSet(i, len(shingles), shingles)
        for i, shingles in enumerate(samples)
    ]
    sets = [set(shingles.tolist()) for shingles in samples]
    similarity = Similarity(percent=percent)

    matches = InvertedIndex(members, similarity).partners(members[-1], 12)
    assert list(matches) == [
        i for i in range(12) if meets_jaccard_threshold(sets[-1], sets[i], percent)
    ]
    merger = ClusterMerger(members, similarity)
    merger.link_members()
    assert [dict(merger.merges()).get(i, i) for i in range(14)] == classes_of(
        sets, percent
    )


def test_connected_components_handles_long_paths(spark):
    path = random.Random(4).sample(range(10, 70), 60)
    edges = [sorted(pair) for pair in [*zip(path, path[1:]), (1, 2), (1, 2)]]
    components = connected_components(
        make_df(spark, node=[b for _, b in edges], label=[a for a, _ in edges])
    )
    assert sorted(components.collect()) == [
        (2, 1),
        *((node, 10) for node in range(11, 70)),
    ]


@pytest.mark.parametrize("folder", ["small_dir", "empty_corpus_dir"])
def test_query_matches_reference_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    query = queries.near_duplicate_classes
    assert row_counts(query(spark, data_dir)) == run_reference_sql(query, data_dir)


def test_edge_case_rows_are_clustered_by_text_only(spark, odd_corpus_dir):
    expected = brute_force_dedup(EDGE_CASE_TEXTS, Similarity(4, 85))
    assert row_counts(queries.near_duplicate_classes(spark, odd_corpus_dir)) == expected


def test_finds_all_matches_across_blocks_and_cells(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(join, "BLOCK_BYTES", 10_000)
    monkeypatch.setattr(cells, "CELL_TEXTS", 8)
    monkeypatch.setattr(cells, "VISITORS_PER_TASK", 16)
    rows = make_near_duplicate_corpus()
    similarity = Similarity(4, 85)
    assert row_counts(
        similarity_classes(documents(spark, rows), similarity)
    ) == brute_force_dedup(rows, similarity)


def test_shuffle_size_scales_linearly_for_templated_pages(spark, monkeypatch):
    original_search = cells._search
    shuffled_rows = Counter()

    def spy_search(candidates, search_fn, result):
        shuffled_rows[n_pages] += candidates.count()
        return original_search(candidates, search_fn, result)

    monkeypatch.setattr(cells, "_search", spy_search)
    template = " ".join(f"shared{i}" for i in range(91))
    for n_pages in (500, 2000):
        pages = [
            (page_id, template + "".join(f" own{page_id}x{i}" for i in range(12)))
            for page_id in range(n_pages)
        ]
        clusters = similarity_classes(documents(spark, pages), Similarity(4, 85))
        assert clusters.where("component_size = 1").count() == n_pages
    assert 0 < shuffled_rows[2000] <= 5 * shuffled_rows[500]


def test_link_counts_include_cross_cell_matches_and_exact_duplicates(
    spark, monkeypatch
):
    monkeypatch.setattr(cells, "CELL_TEXTS", 16)
    rows = make_near_duplicate_corpus() + EDGE_CASE_TEXTS
    sets = [make_shingles(text, 5) for _, text in rows]
    n_links = (
        sum(meets_jaccard_threshold(shingles, other, 80) for other in sets)
        - bool(shingles)
        for shingles in sets
    )
    expected = Counter(zip((doc_id for doc_id, _ in rows), n_links, strict=True))
    assert row_counts(link_counts(documents(spark, rows))) == expected


def test_drop_near_duplicates_keeps_one_full_row_per_cluster(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.dtypes == odd_docs.dtypes
    dropped_rows = row_counts(odd_docs) - row_counts(deduplicated_df)
    assert Counter(row[0] for row in dropped_rows.elements()) == {
        1: 1,
        2: 1,
        3: 1,
        None: 1,
    }
