import math
import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.batches import RaggedArray, mix64
from riskloom.llm.lm import LanguageModel, Settings, scoring, vocabulary
from riskloom.llm.lm.classes import BRANCHING_FACTOR, ClassTree
from riskloom.llm.lm.maxent import MaxEntModel
from tests.llm.corpora import (
    ascii_lower,
    documents,
    generate_text,
    read_texts,
    split_words,
)
from tests.support import to_pandas

N_SYMBOLS = 1024


def tokens_of(text: str | None) -> list[str]:
    return [*split_words(ascii_lower(text)), ""]


def unigram_scores(
    train_texts: list[str], eval_texts: list[str]
) -> list[tuple[int, int, float]]:
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    return [
        (
            len(tokens),
            sum(t in counts for t in tokens),
            sum(math.log10((counts[t] + 0.1) / smoothed_total) for t in tokens),
        )
        for tokens in map(tokens_of, eval_texts)
    ]


def make_untrained_model(
    settings: Settings, initial_weights: np.ndarray | float = 0
) -> MaxEntModel:
    tree = ClassTree.of(
        np.random.default_rng(0).random(N_SYMBOLS) + 0.1, np.ones(N_SYMBOLS, int)
    )
    return MaxEntModel(
        np.zeros((2**settings.table_bits, BRANCHING_FACTOR), np.float32)
        + initial_weights,
        tree,
        settings,
    )


def reference_log_probability(
    symbols: list[int],
    weights: np.ndarray,
    tree: ClassTree,
    smoothed_counts: np.ndarray,
) -> float:
    """Return a text's log10 probability under the default features, using a naive hierarchical softmax."""

    def hash64(value: int) -> int:
        return int(mix64(np.array([value % 2**64], np.uint64))[0])

    log_prob, history = 0.0, [2**63, 2**63]
    for symbol in symbols:
        prev2, prev1 = history[-2:]
        features = (
            hash64(hash64(1) + prev1),
            hash64(hash64(hash64(2) + prev1) + prev2),
            hash64(hash64(3) + prev2),
        )
        node, branches = 0, list(
            map(range, tree.starts, tree.starts + BRANCHING_FACTOR**tree.depths)
        )
        while any(branches):
            rows = [
                feature * (hash64(node) | 1) % 2**64 * len(weights) >> 64
                for feature in features
            ]
            odds = np.exp(weights[rows].sum(axis=0, dtype=float)) * [
                smoothed_counts[b.start : b.stop].sum() for b in branches
            ]
            child = next(i for i, branch in enumerate(branches) if symbol in branch)
            log_prob += math.log10(odds[child] / odds.sum())
            node, subtree, size = (
                node * BRANCHING_FACTOR + child + 1,
                branches[child],
                len(branches[child]) // BRANCHING_FACTOR,
            )
            branches = [
                subtree[i * size : (i + 1) * size] for i in range(BRANCHING_FACTOR)
            ]
        history.append(symbol)
    return log_prob


def test_scores_match_reference_hierarchical_softmax(spark):
    train_texts = [generate_text(seed, 60) for seed in range(80)]
    eval_texts = [generate_text(1, 60), generate_text(999, 90) + " unseen", "", None]
    model = LanguageModel.fit(
        documents(spark, enumerate(train_texts)), Settings(table_bits=12)
    )
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    symbols = {
        word: rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word.encode()))
        )
    }
    model_params = (
        model.weights,
        model.tree(),
        np.array([*map(counts.get, symbols), 0]) + 0.1,
    )
    expected = [
        reference_log_probability(
            [symbols.get(t, len(symbols)) for t in tokens_of(text)], *model_params
        )
        for text in eval_texts
    ]
    result = to_pandas(model.score(documents(spark, enumerate(eval_texts))), "doc_id")
    assert result["score"].tolist() == pytest.approx(expected, rel=1e-5)
    assert result["score"][0] > result["base_score"][0] + 1


def test_counts_and_base_scores_are_exact(spark, corpus_dir):
    rows = read_texts(corpus_dir)
    held_out = [
        doc_id is not None and zlib.crc32(str(doc_id).encode()) % 10 == 0
        for doc_id, _ in rows
    ]
    train_texts = [
        text
        for (_, text), is_held_out in zip(rows, held_out, strict=True)
        if not is_held_out
    ]
    n_train_tokens = sum(len(tokens_of(text)) for text in train_texts)
    expected = [
        (
            doc_id,
            is_held_out,
            n_tokens,
            n_known,
            n_train_tokens,
            pytest.approx(score, rel=1e-10),
        )
        for (doc_id, _), is_held_out, (n_tokens, n_known, score) in zip(
            rows,
            held_out,
            unigram_scores(train_texts, [text for _, text in rows]),
            strict=True,
        )
    ]
    actual = sorted(
        queries.language_model_scores(spark, corpus_dir).collect(),
        key=lambda row: str(row[:5]),
    )
    assert [row[:6] for row in actual] == sorted(expected, key=lambda row: str(row[:5]))
    assert all(-math.inf < row["score"] < 0 for row in actual)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark, medium_dir):
    held_out = to_pandas(queries.language_model_scores(spark, medium_dir)).query(
        "held_out"
    )
    assert (held_out["score"] > held_out["base_score"]).mean() > 0.9


def test_out_of_lexicon_words_are_counted_via_join(spark, monkeypatch, as_if_huge):
    monkeypatch.setattr(vocabulary, "LEXICON_WORDS", 10)
    monkeypatch.setattr(scoring, "FAN_IN", 4)
    monkeypatch.setattr(scoring, "N_SLABS", 4)
    train_texts = [
        f"{generate_text(seed, 30)} one two three four five" for seed in range(200)
    ]
    eval_texts = [
        generate_text(999, 300) + " unseen" * 100,
        "one two three four five",
        "five four three two one",
    ]
    model = LanguageModel.fit(documents(spark, enumerate(train_texts)))
    result = to_pandas(model.score(documents(spark, enumerate(eval_texts))), "doc_id")
    assert result[["n_tokens", "n_known", "base_score"]].to_numpy() == pytest.approx(
        np.array(unigram_scores(train_texts, eval_texts))
    )
    assert result["score"][1] > result["score"][2] + 5

    counts = Counter(token for text in train_texts for token in tokens_of(text))
    words = sorted(counts, key=lambda word: (-counts[word], word.encode()))
    assert [
        word.decode() for word, _ in model.vocabulary.words.orderBy("symbol").collect()
    ] == words
    smoothed_counts = np.array([*map(counts.get, words), 0]) + 0.1
    unigram_model = MaxEntModel(
        np.zeros_like(model.weights), model.tree(), model.settings
    )
    log_probs = unigram_model.log_probabilities(
        RaggedArray.of_lengths(np.arange(len(smoothed_counts)), [len(smoothed_counts)])
    )
    assert np.exp(log_probs) == pytest.approx(
        smoothed_counts / smoothed_counts.sum(), rel=1e-5
    )


@pytest.mark.parametrize("lexicon_words", [10, vocabulary.LEXICON_WORDS])
def test_rare_words_with_same_suffix_are_distinguished_as_context_and_target(
    spark, monkeypatch, lexicon_words
):
    monkeypatch.setattr(vocabulary, "LEXICON_WORDS", lexicon_words)
    frequent_words = " ".join(f"word{i}" for i in range(700))
    model = LanguageModel.fit(
        documents(
            spark, enumerate([frequent_words] * 50 + ["lemon melon", "iron wagon"] * 40)
        )
    )
    eval_texts = ["lemon melon", "lemon wagon", "iron wagon", "iron melon"]
    scores = to_pandas(model.score(documents(spark, enumerate(eval_texts))), "doc_id")[
        "score"
    ]
    assert min(scores[0], scores[2]) > max(scores[1], scores[3]) + 0.5


def test_probabilities_sum_to_one_over_large_vocabulary():
    masses = np.array([9000, 700, 31, 2, 1, 0]) + 0.1
    sizes = np.array([1, 40, 999, 20_001, 300_000, 1])
    tree = ClassTree.of(masses, sizes)
    symbols = np.arange(sizes.sum())
    model = MaxEntModel(
        np.random.default_rng(3).standard_normal((1024, BRANCHING_FACTOR), np.float32),
        tree,
        Settings(table_bits=10),
    )
    texts = RaggedArray.of_lengths(
        np.column_stack([np.full_like(symbols, 77_777), symbols]).ravel(),
        [2] * len(symbols),
    )
    assert np.exp(model.log_probabilities(texts)[1::2]).sum() == pytest.approx(
        1, abs=1e-5
    )
    assert len(tree.priors) < 30


@pytest.mark.parametrize(
    "options", [{}, {"tokens_per_share": 2000}], ids=["one task", "several tasks"]
)
def test_scores_are_independent_of_row_order_and_partitioning(spark, options):
    rows = [(seed, generate_text(seed, 30)) for seed in range(200)]
    settings = Settings(table_bits=12, **options)
    train_dfs = documents(spark, rows).coalesce(1), documents(
        spark, rows[::-1]
    ).repartition(13)
    eval_df = documents(spark, rows[:20])
    first, second = (
        sorted(LanguageModel.fit(docs, settings).score(eval_df).collect())
        for docs in train_dfs
    )
    assert first == second


def test_larger_corpus_adds_sync_rounds_without_exceeding_per_task_token_limit():
    schedules = [
        Settings(tokens_per_share=100).schedule(n_tokens)
        for n_tokens in (0, 400, 1001, 1_000_000)
    ]
    assert schedules == [(2, 1), (2, 2), (4, 3), (100, 100)]


def test_next_symbol_distribution_is_normalized_and_skip_grams_are_learned():
    rng = np.random.default_rng(1)
    model = make_untrained_model(Settings())
    first = rng.integers(20, size=4000)
    middle = rng.integers(N_SYMBOLS, size=4000)
    texts = RaggedArray.of_lengths(
        np.column_stack([first, middle, first + 500]).ravel(), [3] * 4000
    )
    grad_accumulator = np.zeros(len(model.weights), np.float32)
    for _ in range(10):
        model.learn(texts, grad_accumulator)
    completions = RaggedArray.of_lengths(
        np.array([[7, 3, last] for last in range(N_SYMBOLS)]).ravel(), [3] * N_SYMBOLS
    )
    probabilities = np.exp(model.log_probabilities(completions)[2::3])
    assert (
        probabilities.sum() == pytest.approx(1, abs=1e-4)
        and probabilities.argmax() == 507
    )


def test_gradient_matches_finite_differences_with_hash_collisions():
    rng = np.random.default_rng(2)
    texts = RaggedArray.of_lengths(rng.zipf(1.5, 300) % N_SYMBOLS, [100, 200])
    settings = Settings(table_bits=6)
    model = make_untrained_model(settings)
    grad_accumulator = np.zeros(64, np.float32)
    model.learn(texts, grad_accumulator)
    gradient = (
        2
        * np.tanh(model.weights / 2)
        * np.sqrt(1 + grad_accumulator)[:, None]
        / settings.learning_rate
    )

    def log_likelihood(weights: np.ndarray) -> float:
        return (
            make_untrained_model(settings, weights)
            .log_probabilities(texts)
            .sum(dtype=float)
        )

    perturbation = 0.01 * rng.standard_normal(gradient.shape, np.float32)
    assert (
        log_likelihood(perturbation) - log_likelihood(-perturbation)
    ) / 2 == pytest.approx((gradient * perturbation).sum(), rel=0.01)


def test_model_fit_on_empty_corpus_assigns_probability_one(spark):
    scores = LanguageModel.fit(documents(spark, [])).score(
        documents(spark, [(1, "kal vik")])
    )
    assert scores.first() == (
        1,
        3,
        0,
        pytest.approx(0, abs=1e-6),
        pytest.approx(0, abs=1e-6),
    )
