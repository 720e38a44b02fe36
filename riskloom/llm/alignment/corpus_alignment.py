"""Corpus-level token alignment that deduplicates texts so each is tokenized only once.

Rows are partitioned by their full text. Duplicates are pre-aggregated before the shuffle to avoid skew: even a text
that makes up a third of the corpus costs only a row per task. Token ids are persisted for each distinct text, while
links are recomputed from the ids and a token length lookup table, which is cheaper than storing them. Per-text metrics
are joined back to the documents as the final step.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.functions.sql import over_clause
from riskloom.llm.alignment.links import AlignmentLinks, written_ids
from riskloom.llm.alignment.vocabularies import (
    TokenizerAdapter,
    load_speller,
    load_token_bytes,
)
from riskloom.llm.batches import RaggedArray, limit_batch_size, broadcast_lazy
from riskloom.llm.corpus import select_texts
from riskloom.operators.columns import aggregate, union_by_name, with_columns
from riskloom.operators.joins import skew_join
from riskloom.runtime import parquet_writer, new_scratch_dir, stage

# Approximate number of id pair counts (17 bytes each) to broadcast at a time. Larger tables take multiple passes.
PAIRS_PER_PASS = 2**22
# Target bytes of distinct text to tokenize per task, and number of token ids to align per sub-batch.
TEXT_BYTES_PER_TASK = 32 * 2**20
IDS_AT_ONCE = 2**17

_TEXT_KEY_EXPR = "unhex(sha2(text, 256)) AS text_key"
_TOKENIZED_SCHEMA = "text_key binary, copies bigint, ids_a binary, ids_b binary"
_GROUPS_SCHEMA = "text_key binary, n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups binary"


@dataclass(frozen=True)
class Alignment:
    """Alignment between two tokenizations, A and B, of each text prefixed with a space.

    Two tokens are *linked* if their byte ranges overlap. A *group* ends at each token boundary shared by A and B.
    A text has no tokens if it is null or empty, or if either tokenization does not round-trip to its exact bytes.

    Per-text results are keyed by ``text_key``; use ``by_document`` to join them back to the input rows.
    """

    documents: DataFrame
    texts: DataFrame
    linker: "_Linker"

    @classmethod
    def of(cls, docs: DataFrame, path_a: str, path_b: str) -> Self:
        """Tokenize ``docs`` using two local files, each a byte-level ``tokenizer.json`` or a SentencePiece model.

        Special tokens are neither added nor recognized. Columns other than ``doc_id`` and ``text`` are ignored, and
        empty input produces empty results.
        """
        spark = docs.sparkSession
        texts = select_texts(docs)
        definitions = [Path(path).read_bytes() for path in (path_a, path_b)]
        linker = _Linker(
            *(
                np.array(list(map(len, load_token_bytes(defn))), np.int16)
                for defn in definitions
            )
        )
        documents = stage(
            texts.selectExpr("doc_id", _TEXT_KEY_EXPR, "octet_length(text) AS n_bytes")
        )
        n_bytes = documents.selectExpr("coalesce(sum(n_bytes), 0)").first()[0]
        n_partitions = max(
            math.ceil(n_bytes / TEXT_BYTES_PER_TASK),
            spark.sparkContext.defaultParallelism,
        )

        partial_counts = texts.select("text").mapInArrow(
            _count_duplicates, "text string, copies bigint"
        )
        distinct = aggregate(
            partial_counts.repartition(n_partitions, "text"),
            ["text"],
            {"copies": "sum(copies)"},
        )
        prefixed = distinct.selectExpr(
            _TEXT_KEY_EXPR, "copies", "binary(IF(text = '', '', ' ' || text)) AS text"
        )
        tokenized = _tokenize_texts(
            prefixed,
            [broadcast_lazy(spark, load_speller, defn) for defn in definitions],
            linker,
        )
        parquet_writer(tokenized).save(
            path := new_scratch_dir(spark, "tokenized"), compression="zstd"
        )
        return cls(
            documents.drop("n_bytes"),
            spark.read.schema(_TOKENIZED_SCHEMA).parquet(path),
            linker,
        )

    def groups(self) -> DataFrame:
        """Return ``n_a``, ``n_b``, ``n_groups``, ``n_links`` and ``groups`` for each distinct text.

        The ``groups`` column holds the aligned token ids, formatted as ``a1,a2|b1;a3|b2``.
        """
        linker = self.linker
        get_id_strings = broadcast_lazy(
            self.texts.sparkSession, written_ids, linker.n_ids
        )

        def compute_groups(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch, links in linker.link(batches):
                yield pa.record_batch(
                    {
                        "text_key": batch["text_key"],
                        "n_a": links.a.lengths,
                        "n_b": links.b.lengths,
                        "n_groups": links.n_groups,
                        "n_links": links.ends.lengths,
                        "groups": links.groups(get_id_strings()),
                    }
                )

        return with_columns(
            self.texts.mapInArrow(compute_groups, _GROUPS_SCHEMA),
            {"groups": "string(groups)"},
        )

    def pair_counts(self) -> DataFrame:
        """Return each linked ``id_a`` and ``id_b`` pair with the ``count`` of input rows that contain it.

        ``is_best`` flags the pair with the highest count for each ``id_a``, including all ties.
        """
        linker = self.linker

        def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for input_batch in batches:
                tables = []
                for batch, links in linker.link([input_batch]):
                    pairs, text_indices, _ = links.pairs(linker.n_ids)
                    starts = np.flatnonzero(np.diff(pairs, prepend=-1) != 0)
                    counts = np.add.reduceat(
                        batch["copies"].to_numpy().take(text_indices), starts
                    )
                    tables.append(
                        pa.table({"pair": pairs.take(starts), "count": counts})
                    )
                merged = (
                    pa.concat_tables(tables)
                    .group_by("pair", use_threads=False)
                    .aggregate([("count", "sum")])
                )
                yield from merged.select(["pair", "count_sum"]).to_batches()

        partial_counts = self.texts.drop("text_key").mapInArrow(
            count_pairs, "pair bigint, count_sum bigint"
        )
        counts = aggregate(partial_counts, ["pair"], {"count": "sum(count_sum)"})
        unpacked = counts.selectExpr(
            f"pair div {linker.n_ids} AS id_a",
            f"pair % {linker.n_ids} AS id_b",
            "count",
        )
        return with_columns(
            unpacked, {"is_best": f"count = max(count) {over_clause(['id_a'])}"}
        )

    def agreement(self, pair_counts: DataFrame) -> DataFrame:
        """Score the links of each distinct text against ``pair_counts``.

        ``n_best`` is the number of links whose pair is flagged ``is_best``, and ``count_sum`` is the sum of the pair
        counts over all links. ``pair_counts`` may come from another corpus; missing pairs contribute zero.
        """
        counts = stage(
            pair_counts.selectExpr(
                f"id_a * {self.linker.n_ids} + id_b AS pair", "count", "is_best"
            )
        )
        n_passes = max(math.ceil(counts.count() / PAIRS_PER_PASS), 1)
        shards = (
            counts.where(f"pmod(xxhash64(pair), {n_passes}) = {shard_id}")
            for shard_id in range(n_passes)
        )
        agg_exprs = {name: f"sum({name})" for name in ("n_best", "count_sum")}
        return aggregate(
            union_by_name(map(self._agreement_with, shards)), ["text_key"], agg_exprs
        )

    def by_document(self, text_results: DataFrame) -> DataFrame:
        """Join per-text results to each input row's ``doc_id``. Null and duplicate ids are passed through."""
        return skew_join(self.documents, text_results, ["text_key"]).drop("text_key")

    def _agreement_with(self, counts: DataFrame) -> DataFrame:
        linker = self.linker
        table = counts.toArrow().sort_by("pair")
        # Append a sentinel that matches no pair so that binary search results always stay in bounds.
        sentinel = {"pair": np.iinfo(np.int64).max, "count": 0, "is_best": False}
        lookup_bc = counts.sparkSession.sparkContext.broadcast(
            [np.append(table[name], value) for name, value in sentinel.items()]
        )

        def compute_agreement(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            known_pairs, count, is_best = lookup_bc.value
            for batch, links in linker.link(batches):
                pairs, text_indices, n_links = links.pairs(linker.n_ids)
                pair_indices = known_pairs.searchsorted(pairs)
                n_links *= known_pairs.take(pair_indices) == pairs
                n_best, count_sum = np.zeros((2, len(batch)), np.int64)
                np.add.at(n_best, text_indices, n_links * is_best.take(pair_indices))
                np.add.at(count_sum, text_indices, n_links * count.take(pair_indices))
                yield pa.record_batch(
                    {
                        "text_key": batch["text_key"],
                        "n_best": n_best,
                        "count_sum": count_sum,
                    }
                )

        scores = stage(
            self.texts.mapInArrow(
                compute_agreement, "text_key binary, n_best bigint, count_sum bigint"
            )
        )
        lookup_bc.destroy()
        return scores


@dataclass(frozen=True)
class _Linker:
    """Computes links from stored token ids, using only the token byte lengths of both vocabularies."""

    lengths_a: np.ndarray
    lengths_b: np.ndarray

    @property
    def n_ids(self) -> int:
        return max(len(self.lengths_a), len(self.lengths_b))

    @property
    def id_type(self) -> np.dtype:
        return np.min_scalar_type(self.n_ids - 1)

    def link(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[tuple[pa.RecordBatch, AlignmentLinks]]:
        """Yield sub-batches small enough to fit in the CPU cache, each with its links."""
        for batch in batches:
            sub_batch_ids = (
                RaggedArray.of_binary(batch["ids_a"], self.id_type).offsets[:-1]
                // IDS_AT_ONCE
            )
            for start, end in pairwise(
                [
                    *np.flatnonzero(np.diff(sub_batch_ids, prepend=-1)).tolist(),
                    len(batch),
                ]
            ):
                sub_batch = batch[start:end]
                a, b = (
                    RaggedArray.of_binary(sub_batch[name], self.id_type)
                    for name in ("ids_a", "ids_b")
                )
                yield sub_batch, AlignmentLinks.between(
                    a, b, self.lengths_a, self.lengths_b
                )


def _count_duplicates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each text within each batch, before the shuffle.

    With Spark's built-in partial aggregation, the session config would determine the post-shuffle partition count.
    """
    for batch in batches:
        yield pa.RecordBatch.from_struct_array(
            batch["text"].value_counts()
        ).rename_columns(["text", "copies"])
    pa.default_memory_pool().release_unused()


def _tokenize_texts(
    texts: DataFrame,
    tokenizer_loaders: list[Callable[[], TokenizerAdapter]],
    linker: _Linker,
) -> DataFrame:
    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer_a, tokenizer_b = (load() for load in tokenizer_loaders)
        for batch in limit_batch_size(batches):
            a, b = tokenizer_a.encode(batch["text"]), tokenizer_b.encode(batch["text"])
            is_lossless = pc.and_(
                tokenizer_a.spells(a, batch["text"]),
                tokenizer_b.spells(b, batch["text"]),
            )
            serialized = (
                RaggedArray(ids.values.astype(linker.id_type), ids.offsets).to_binary()
                for ids in (a, b)
            )
            ids_a, ids_b = (pc.if_else(is_lossless, ids, b"") for ids in serialized)
            yield batch.drop_columns("text").append_column(
                "ids_a", ids_a
            ).append_column("ids_b", ids_b)
        pa.default_memory_pool().release_unused()

    return texts.mapInArrow(tokenize, _TOKENIZED_SCHEMA)
