import zlib
from collections import Counter

import numpy as np
import pytest

from riskloom.llm import queries
from riskloom.llm.batches import RaggedArray
from riskloom.llm.language import UNDETERMINED, LanguageIdentifier, windows
from riskloom.llm.language.network import PAD_ID, BidirectionalGru, TrainingConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    documents,
    generate_text,
    row_counts,
)
from tests.support import to_pandas, load


@pytest.fixture(scope="module")
def identifier(spark) -> LanguageIdentifier:
    rows = [
        (seed, generate_text(seed, 40, lang), lang)
        for seed in range(30)
        for lang in SYLLABLES
    ]
    return LanguageIdentifier.fit(
        documents(spark, rows), training=TrainingConfig(steps=60)
    )


def reference_byte_probabilities(network: BidirectionalGru, data: bytes) -> np.ndarray:
    """Return per-byte class probabilities from one unwindowed pass over the full text in each direction."""
    logits = np.tile(network.bias.ravel().astype(float), (len(data), 1))
    for direction, positions in enumerate(
        [range(len(data)), reversed(range(len(data)))]
    ):
        hidden = np.zeros(network.embedding.shape[-1])
        for pos in positions:
            input_proj = network.embedding[direction, :, data[pos]]
            hidden_proj = hidden @ network.recurrence[direction]
            update_gate, reset_gate = 1 / (
                1 + np.exp(-2 * (input_proj[:2] + hidden_proj[:2]))
            )
            hidden = update_gate * hidden + (1 - update_gate) * np.tanh(
                input_proj[2] + reset_gate * hidden_proj[2]
            )
            logits[pos] += network.readout[direction] @ hidden
    return np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)


def test_predictions_match_unwindowed_reference(spark, identifier):
    texts = [
        generate_text(1, 150, "south") + " é " + generate_text(2, 200, "east"),
        "k" * 256,
        "k" * 257,
        "é" * 300,
        "a",
        generate_text(3, 90),
    ]
    docs = documents(spark, enumerate(texts))
    expected = [
        reference_byte_probabilities(identifier.network, t.encode()) for t in texts
    ]
    result = to_pandas(identifier.predict(docs), "doc_id")
    assert result["lang_pred"].tolist() == [
        identifier.languages[probs.mean(axis=0).argmax()] for probs in expected
    ]
    assert result["score"].tolist() == pytest.approx(
        [probs.mean(axis=0).max() for probs in expected], abs=1e-5
    )
    labels = [row["labels"] for row in sorted(identifier.label_bytes(docs).collect())]
    assert labels == [probs.argmax(axis=1).tolist() for probs in expected]


@pytest.mark.parametrize("sweeps", [0, windows.SWEEPS_OVER_ALL_SEAMS])
def test_long_range_hidden_state_propagates_across_window_boundaries(
    monkeypatch, sweeps
):
    monkeypatch.setattr(windows, "WINDOW_BYTES", 8)
    monkeypatch.setattr(windows, "SWEEPS_OVER_ALL_SEAMS", sweeps)
    rng = np.random.default_rng(2)
    lengths = [400, 0, 8, 9, 1, 203]
    network = BidirectionalGru.random(3, 4, rng)
    network.embedding[:, 0] += 2
    texts = RaggedArray.of_lengths(rng.integers(0, 3, sum(lengths), np.uint8), lengths)
    expected = np.array(
        [
            reference_byte_probabilities(network, text.tobytes()).sum(axis=0)
            for text in texts
        ]
    )
    assert windows.ByteWindows.of(texts).probability_sums(network) == pytest.approx(
        expected, rel=1e-4
    )


def test_ties_resolve_to_first_language(spark):
    network = BidirectionalGru.random(2, 4, np.random.default_rng(0))
    uniform_model = LanguageIdentifier(
        ["south", "north"], network._replace(readout=0 * network.readout)
    )
    assert uniform_model.predict(
        documents(spark, [(1, generate_text(1, 90))])
    ).first() == (1, "south", 0.5)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = BidirectionalGru(
        *(weights.astype(np.float64) for weights in BidirectionalGru.random(3, 4, rng))
    )
    input_ids = rng.integers(0, 5, (6, 4))
    labels = np.array([0, 1, 2, 1])
    input_ids[3:, 1] = PAD_ID

    def compute_loss(model: BidirectionalGru) -> float:
        return -np.log(
            model.probabilities(input_ids)[labels, :, np.arange(4)][
                input_ids.T != PAD_ID
            ]
        ).mean()

    for name, gradient in network.gradients(input_ids, labels)._asdict().items():
        perturbation, weights = 1e-6 * rng.standard_normal(gradient.shape), getattr(
            network, name
        )
        loss_plus, loss_minus = (
            compute_loss(network._replace(**{name: weights + sign * perturbation}))
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * perturbation).sum(), rel=1e-5
        ), name


def test_output_uses_bidirectional_context_and_ignores_padding():
    network = BidirectionalGru.random(3, 8, np.random.default_rng(1))

    def predict_middle(*input_ids: int) -> np.ndarray:
        return network.probabilities(np.array(input_ids)[:, None])[:, 1, 0]

    assert predict_middle(1, 2, 3) == pytest.approx(
        predict_middle(1, 2, 3, PAD_ID, PAD_ID), abs=1e-6
    )
    assert (
        predict_middle(9, 2, 3)
        != pytest.approx(predict_middle(1, 2, 3))
        != predict_middle(1, 2, 9)
    )


def test_predicts_language_of_held_out_documents(spark, small_dir):
    result = to_pandas(queries.predicted_languages(spark, small_dir), "doc_id")
    assert result["held_out"].tolist() == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in result.index
    ]
    is_correct = (
        result["lang_pred"]
        == load(small_dir, "documents").set_index("doc_id").sort_index()["lang"]
    )
    assert (
        is_correct[result["held_out"]].mean() >= 0.95
        and result["score"].between(0, 1).all()
    )


def test_texts_without_letters_are_undetermined(spark, odd_corpus_dir):
    result = queries.predicted_languages(spark, odd_corpus_dir)
    actual = row_counts(
        result.selectExpr(
            "doc_id", f"lang_pred = '{UNDETERMINED}'", "score = 0", "held_out IS NULL"
        )
    )
    no_letter_flags = [
        (doc_id, not any(map(str.isalpha, text or "")))
        for doc_id, text in EDGE_CASE_TEXTS
    ]
    assert actual == Counter(
        (doc_id, has_no_letters, has_no_letters, False)
        for doc_id, has_no_letters in no_letter_flags
    )


def test_predicts_undetermined_without_training_labels(spark, empty_corpus_dir):
    assert queries.predicted_languages(spark, empty_corpus_dir).count() == 0
    unlabelled = documents(spark, [(1, "kalvik")])
    assert row_counts(LanguageIdentifier.fit(unlabelled).predict(unlabelled)) == {
        (1, UNDETERMINED, 0.0): 1
    }
    with pytest.warns(UserWarning, match="every document is dropped"):
        assert (
            LanguageIdentifier.fit(unlabelled)
            .keep_identified(unlabelled, 0.5)
            .isEmpty()
        )


def test_mixed_language_text_is_scored_over_all_bytes(spark, identifier):
    prefix = generate_text(1, 300, "south") + " "
    suffix = generate_text(2, 900, "east")
    docs = documents(spark, [(1, prefix + suffix)])
    split_offset = len(prefix.encode())
    labels = np.array(identifier.languages)[
        identifier.label_bytes(docs).first()["labels"]
    ]
    assert len(labels) == split_offset + len(suffix.encode())
    assert (labels[:split_offset] == "south").mean() > 0.95 and (
        labels[split_offset:] == "east"
    ).mean() > 0.95
    assert identifier.predict(docs).first()[1:] == (
        "east",
        pytest.approx(1 - split_offset / len(labels), abs=0.03),
    )


def test_keep_identified_filters_by_confidence_and_language(spark, identifier):
    multilingual_text = " ".join(
        generate_text(3, 300 if lang == "east" else 450, lang) for lang in SYLLABLES
    )
    docs = documents(
        spark,
        enumerate(
            [
                generate_text(1, 50),
                generate_text(2, 50, "east"),
                multilingual_text,
                "12 34",
                None,
            ]
        ),
    )
    assert (
        sorted(identifier.keep_identified(docs, 0.5).collect())
        == sorted(docs.collect())[:2]
    )
    assert [
        row["doc_id"]
        for row in identifier.keep_identified(docs, 0.5, ["east"]).collect()
    ] == [1]
