"""Train the network on a bounded sample of labelled documents and run inference on the full text of every document."""

import warnings
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, expr, lit, struct, when

from riskloom.functions.sql import literal
from riskloom.llm.batches import RaggedArray, slice_by_bytes
from riskloom.llm.corpus import TEXT_EXPR, transform_preserving_columns, select_texts
from riskloom.llm.language.network import BidirectionalGru, TrainingConfig
from riskloom.llm.language.windows import ByteWindows
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import top_n_per_group
from riskloom.runtime import spread

UNDETERMINED = "und"

_LETTER_PATTERN = r"\p{L}"


@dataclass(frozen=True)
class LanguageIdentifier:
    """A language classifier: the learned ``languages`` and the trained ``network``. Predictions use only the text."""

    languages: Sequence[str]
    network: BidirectionalGru

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        max_per_language: int = 1000,
        max_documents: int = 50_000,
        excerpt_chars: int = 1024,
        training: TrainingConfig = TrainingConfig(),
    ) -> Self:
        """Train on the rows that have a ``lang`` and a text containing at least one letter.

        The three limits bound the sample: documents are sampled by hash, evenly across languages, and each contributes
        one excerpt at a hash-derived offset. If no row qualifies, the identifier predicts ``UNDETERMINED`` for every
        text.
        """
        ranked = top_n_per_group(
            _sample_excerpts(docs, 2 * max_per_language, excerpt_chars),
            ["lang"],
            "draw",
            max_per_language,
        )
        sample = ranked.orderBy("place", "lang").limit(max_documents).toArrow()
        if not sample.num_rows:
            return cls(
                [],
                BidirectionalGru.random(
                    1, training.hidden_size, np.random.default_rng(training.seed)
                ),
            )
        labels = sample["lang"].combine_chunks().dictionary_encode()
        texts = RaggedArray.of_binary(sample["text"].combine_chunks())
        languages = labels.dictionary.to_pylist()
        return cls(
            languages,
            BidirectionalGru.train(
                texts, labels.indices.to_numpy(), len(languages), training
            ),
        )

    def predict(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id``, its most likely language ``lang_pred``, and that probability as ``score``.

        Probabilities are averaged over all bytes of a document, and ties go to the first language. A text that is null
        or has no letters is ``UNDETERMINED`` with score 0. Ids are passed through unchanged.
        """
        return (
            spread(select_texts(docs))
            .select("doc_id", self._prediction().alias("found"))
            .select("doc_id", "found.*")
        )

    def keep_identified(
        self,
        docs: DataFrame,
        min_score: float,
        allowed_languages: Sequence[str] | None = None,
    ) -> DataFrame:
        """Keep the rows predicted as one of ``allowed_languages`` with at least ``min_score``, with all their columns.

        All learned languages are allowed by default. If none was learned, every row is dropped, with a warning unless
        ``docs`` is empty.
        """
        if not self.languages and not docs.isEmpty():
            warnings.warn(
                "No language was learned, so every document is dropped. Is `lang` filled in?",
                stacklevel=2,
            )
        is_accepted = (col("found.score") >= min_score) & col("found.lang_pred").isin(
            [*(allowed_languages or self.languages)]
        )
        return transform_preserving_columns(
            docs,
            lambda df: spread(df)
            .withColumn("found", self._prediction())
            .where(is_accepted),
        )

    def label_bytes(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``doc_id`` and ``labels``, the index in ``languages`` predicted for every byte."""
        network = self.network

        @arrow_udf("array<smallint>")
        def predict_labels(texts: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    _predict_byte_labels(network, texts[chunk])
                    for chunk in slice_by_bytes(texts)
                ]
            )

        return spread(select_texts(docs)).select(
            "doc_id", predict_labels("text").alias("labels")
        )

    def _prediction(self) -> Column:
        network = self.network
        languages = pa.array(self.languages, pa.string())

        @arrow_udf("lang_pred string, score double")
        def predict_language(texts: pa.Array) -> pa.Array:
            probabilities = np.vstack(
                [
                    _predict_mean_probabilities(network, texts[chunk])
                    for chunk in slice_by_bytes(texts)
                ]
            )
            fields = [
                languages.take(probabilities.argmax(axis=1)),
                pa.array(probabilities.max(axis=1).clip(0, 1)),
            ]
            return pa.StructArray.from_arrays(fields, ["lang_pred", "score"])

        text = expr(TEXT_EXPR)
        undetermined = struct(
            lit(UNDETERMINED).alias("lang_pred"), lit(0.0).alias("score")
        )
        return (
            when(text.rlike(_LETTER_PATTERN), predict_language(text)).otherwise(
                undetermined
            )
            if self.languages
            else undetermined
        )


def _sample_excerpts(docs: DataFrame, per_language: int, n_chars: int) -> DataFrame:
    """Sample excerpts from about ``per_language`` documents of each language.

    Documents are sampled before any shuffle, so a frequent language cannot skew a task.
    """
    labelled = select_texts(docs, "lang").where(
        f"lang IS NOT NULL AND text RLIKE {literal(_LETTER_PATTERN)}"
    )
    with_counts = LookupTable.of(labelled.groupBy("lang").count()).attach(
        labelled, ["lang"]
    )
    with_sample_key = with_counts.selectExpr(
        "*", "xxhash64(doc_id, text) / pow(2, 64) + 0.5D AS draw"
    )
    start = f"int(1 + pmod(xxhash64(text), greatest(length(text) - {n_chars} + 1, 1)))"
    return with_sample_key.where(f"draw * count <= {per_language}").selectExpr(
        "string(lang) AS lang", "draw", f"substr(text, {start}, {n_chars}) AS text"
    )


def _predict_mean_probabilities(
    network: BidirectionalGru, column: pa.Array
) -> np.ndarray:
    texts = RaggedArray.of_binary(column)
    return (
        ByteWindows.of(texts).probability_sums(network)
        / np.maximum(texts.lengths, 1)[:, None]
    )


def _predict_byte_labels(network: BidirectionalGru, column: pa.Array) -> pa.Array:
    texts = RaggedArray.of_binary(column)
    return pa.ListArray.from_arrays(
        texts.offsets, ByteWindows.of(texts).labels(network)
    )
