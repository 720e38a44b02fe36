"""Distributed language model training and document scoring."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import astuple, dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from riskloom.functions.sql import Sql
from riskloom.llm.batches import (
    RaggedArray,
    limit_batch_size,
    lengths_to_offsets,
    broadcast_lazy,
)
from riskloom.llm.corpus import select_texts
from riskloom.llm.lm.classes import BRANCHING_FACTOR, ClassTree
from riskloom.llm.lm.maxent import MaxEntModel, Settings
from riskloom.llm.lm.vocabulary import SMOOTHING, FrequencySpectrum, Vocabulary
from riskloom.llm.lm.weight_table import WeightTable, apply_updates
from riskloom.runtime import parquet_writer, new_scratch_dir, spread

# The weight table is split into N_SLABS row blocks, each averaged over at most FAN_IN tasks at a time.
N_SLABS = 256
FAN_IN = 256

_SHUFFLE_BUFFER_TOKENS = 2**20
_UPDATE_SCHEMA = "slab bigint, task bigint, change binary, effort binary"
_SCORE_SCHEMA = (
    "doc_id bigint, n_tokens bigint, n_known bigint, base_score double, score double"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model of P(word | history) over the full training vocabulary; see ``MaxEntModel`` and ``Vocabulary``.

    The vocabulary, encoded ``corpus`` and weight ``table`` stay on the cluster and are not collected to the driver.
    """

    vocabulary: Vocabulary
    corpus: DataFrame
    tree: Callable[[], ClassTree]
    table: WeightTable
    settings: Settings

    @classmethod
    def fit(
        cls, docs: DataFrame, settings: Settings = Settings(), held_out: Sql = "false"
    ) -> Self:
        """Fit the vocabulary and weights on all rows whose ``doc_id`` is not ``held_out``, including duplicates.

        Counts are exact, and the weights are independent of row order and partitioning. With no training rows, every
        token is out of vocabulary and has probability 1.
        """
        spark = docs.sparkSession
        texts = spread(select_texts(docs))
        is_training = f"({held_out}) IS NOT TRUE"
        vocabulary = Vocabulary.fit(texts.where(is_training))
        spectrum = vocabulary.spectrum
        tree = broadcast_lazy(
            spark, ClassTree.of, spectrum.counts + SMOOTHING, spectrum.sizes
        )
        n_syncs, n_tasks = settings.schedule(spectrum.n_tokens)
        encoded = vocabulary.encode(texts).selectExpr(
            "*", f"IF({is_training}, pmod(draw, {n_syncs}), -1) AS sync"
        )
        path = new_scratch_dir(spark, "encoded")
        parquet_writer(encoded).partitionBy("sync").save(path, compression="zstd")
        corpus = spark.read.schema(encoded.schema).parquet(path)

        partition_id = expr(f"int(pmod(draw, {n_syncs * n_tasks}) div {n_syncs})")
        table = WeightTable(2**settings.table_bits, N_SLABS)
        for sync_round in range(n_syncs):
            shards = (
                corpus.where(f"sync = {sync_round}")
                .repartitionById(n_tasks, partition_id)
                .sortWithinPartitions("draw")
            )
            updates = _average_updates(
                _compute_local_updates(shards, spectrum, tree, table, settings), n_tasks
            )
            table = apply_updates(table, updates, n_tasks)
        return cls(vocabulary, corpus, tree, table, settings)

    @property
    def weights(self) -> np.ndarray:
        """A driver-side copy of the weights, for inspection only. Training and scoring never create one."""
        return self.table.read()[0]

    @property
    def n_tokens(self) -> int:
        return self.vocabulary.spectrum.n_tokens

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training) and two scores for each row.

        ``score`` is the log10 probability of the full text under this model, and ``base_score`` is the same under a
        unigram model with additive ``SMOOTHING``. A null or empty text is scored as a single end-of-text token. IDs are
        passed through.
        """
        return self._scores(self.vocabulary.encode(spread(select_texts(docs))))

    def score_corpus(self) -> DataFrame:
        """Score all rows passed to ``fit``, including held-out rows, without re-encoding them."""
        return self._scores(spread(self.corpus))

    def _scores(self, encoded: DataFrame) -> DataFrame:
        spectrum = self.vocabulary.spectrum
        tree = self.tree
        table = self.table
        settings = self.settings

        def load_model(*table_fields) -> MaxEntModel:
            return MaxEntModel(WeightTable(*table_fields).read()[0], tree(), settings)

        get_model = broadcast_lazy(encoded.sparkSession, load_model, *astuple(table))

        def score_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            model = get_model()
            for batch in limit_batch_size(batches, "symbols"):
                texts = spectrum.symbols_of(batch)
                log_probs = RaggedArray(
                    model.log_probabilities(texts), texts.offsets
                ).sums()
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_tokens": texts.lengths,
                        "n_known": np.diff(
                            lengths_to_offsets(texts.values != spectrum.unseen)[
                                texts.offsets
                            ]
                        ),
                        "base_score": RaggedArray(
                            spectrum.unigram_logs(texts.values), texts.offsets
                        ).sums(),
                        "score": np.minimum(log_probs / math.log(10), 0),
                    }
                )

        return encoded.select("doc_id", "symbols", "found").mapInArrow(
            score_partition, _SCORE_SCHEMA
        )


def _compute_local_updates(
    encoded: DataFrame,
    spectrum: FrequencySpectrum,
    tree: Callable[[], ClassTree],
    start: WeightTable,
    settings: Settings,
) -> DataFrame:
    """Train on each partition and return the weight and AdaGrad accumulator (``effort``) deltas per task and slab."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, initial_sq_sums = start.read()
        model = MaxEntModel(weights, tree(), settings)
        grad_sq_sums = initial_sq_sums.copy()
        for texts in _rebatch_texts(
            text
            for batch in limit_batch_size(batches, "symbols")
            for text in spectrum.symbols_of(batch)
        ):
            model.learn(texts, grad_sq_sums)
        if (grad_sq_sums > initial_sq_sums).any():
            yield _build_update_batch(
                range(N_SLABS),
                TaskContext.get().partitionId(),
                model.weights - weights,
                grad_sq_sums - initial_sq_sums,
            )

    return encoded.select("symbols", "found").mapInArrow(
        train_partition, _UPDATE_SCHEMA
    )


def _rebatch_texts(texts: Iterable[np.ndarray]) -> Iterator[RaggedArray]:
    """Rebatch texts by token count, so batch boundaries do not depend on how Spark batched the input."""
    buffer, n_tokens = [], 0
    for text in texts:
        buffer.append(text)
        n_tokens += len(text)
        if n_tokens >= _SHUFFLE_BUFFER_TOKENS:
            yield RaggedArray.of_lengths(np.concatenate(buffer), list(map(len, buffer)))
            buffer, n_tokens = [], 0
    if buffer:
        yield RaggedArray.of_lengths(np.concatenate(buffer), list(map(len, buffer)))


def _average_updates(updates: DataFrame, n_tasks: int) -> DataFrame:
    """Tree-aggregate the updates to one per slab, weighting each task by its sum of squared gradients for each row."""

    def average_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("change")
        grad_sq_sums = RaggedArray.of_binary(
            group["effort"].combine_chunks(), np.float32
        ).values.reshape(len(group), -1)
        deltas = RaggedArray.of_binary(
            group["change"].combine_chunks(), np.float16
        ).values.reshape(*grad_sq_sums.shape, BRANCHING_FACTOR)
        total_sq_sums = grad_sq_sums.sum(axis=0)
        mean_delta = (
            deltas * (grad_sq_sums / np.maximum(total_sq_sums, 1e-30))[..., None]
        ).sum(axis=0)
        return pa.table(
            _build_update_batch(
                [key[0].as_py()], key[1].as_py(), mean_delta, total_sq_sums
            )
        )

    while n_tasks > FAN_IN:
        grouped = updates.withColumn("task", expr(f"task div {FAN_IN}")).groupBy(
            "slab", "task"
        )
        updates = grouped.applyInArrow(average_group, _UPDATE_SCHEMA)
        n_tasks = math.ceil(n_tasks / FAN_IN)
    return (
        updates.withColumn("task", lit(0))
        .groupBy("slab", "task")
        .applyInArrow(average_group, _UPDATE_SCHEMA)
    )


def _build_update_batch(
    slabs: range | list[int], task: int, delta: np.ndarray, effort: np.ndarray
) -> pa.RecordBatch:
    def serialize_slabs(values: np.ndarray) -> list[bytes]:
        return [slab.tobytes() for slab in values.reshape(len(slabs), -1)]

    columns = [
        list(slabs),
        [task] * len(slabs),
        serialize_slabs(delta.astype(np.float16)),
        serialize_slabs(effort),
    ]
    return pa.record_batch(columns, names=["slab", "task", "change", "effort"])
