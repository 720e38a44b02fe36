"""Exact token counts for the training corpus, and encoding of texts as symbols (one integer ID per distinct token).

A text is tokenized into its words, with ASCII letters lowercased, followed by an end-of-text token (the empty string).
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    desc,
    expr,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from riskloom.functions.sql import typed_array
from riskloom.llm.batches import (
    RaggedArray,
    limit_batch_size,
    split_lowercase_words,
    lengths_to_offsets,
)
from riskloom.operators.joins import skew_join
from riskloom.runtime import stage

SMOOTHING = 0.1
# Size and word length limits for the broadcast lexicon of the most frequent words. A join resolves all other words.
LEXICON_WORDS = 2**18
MAX_LEXICON_WORD_BYTES = 64

# The low bits of ``monotonically_increasing_id`` hold the row number within a partition.
_ROW_BITS = 33
_PARTIALLY_ENCODED_SCHEMA = (
    "doc_id bigint, draw bigint, symbols binary, unlisted array<binary>"
)


def tokenize(texts: pa.Array) -> tuple[RaggedArray, np.ndarray]:
    """Return the flattened tokens of all texts and each text's offset into them."""
    words, doc_offsets = split_lowercase_words(RaggedArray.of_binary(texts))
    tokens = RaggedArray(
        words.values,
        np.insert(words.offsets, doc_offsets[1:], words.offsets[doc_offsets[1:]]),
    )
    return tokens, doc_offsets + np.arange(len(doc_offsets))


def count_tokens(texts: DataFrame) -> DataFrame:
    """Return one row per distinct token, with columns ``word`` and ``count``."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.chunked_array(
                [
                    tokenize(chunk["text"])[0].to_binary()
                    for chunk in limit_batch_size([batch])
                ],
                pa.binary(),
            )
            yield pa.RecordBatch.from_struct_array(
                tokens.value_counts()
            ).rename_columns(["word", "count"])
        pa.default_memory_pool().release_unused()

    partial_counts = texts.select("text").mapInArrow(
        count_batches, "word binary, count bigint"
    )
    return partial_counts.groupBy("word").agg(F.sum("count").alias("count"))


class FrequencySpectrum(NamedTuple):
    """The distinct token ``counts`` in descending order, and the number of symbols with each count (``sizes``).

    A corpus of n tokens has fewer than sqrt(2n) distinct counts. The last count is 0, for the single symbol shared by
    all out-of-vocabulary words.
    """

    counts: np.ndarray
    sizes: np.ndarray

    @property
    def n_tokens(self) -> int:
        return int(self.counts @ self.sizes)

    @property
    def unseen(self) -> int:
        return int(self.sizes.sum()) - 1

    @property
    def symbol_type(self) -> np.dtype:
        return np.min_scalar_type(self.unseen)

    def unigram_logs(self, symbols: np.ndarray) -> np.ndarray:
        """Return the smoothed log10 unigram probability of each symbol."""
        smoothed_counts = self.counts + SMOOTHING
        return np.log10(smoothed_counts / (smoothed_counts @ self.sizes)).take(
            self.sizes.cumsum().searchsorted(symbols, "right")
        )

    def symbols_of(self, encoded: pa.RecordBatch) -> RaggedArray:
        """Return the symbols of rows from ``Vocabulary.encode``, filling lexicon misses with the join results."""
        texts = RaggedArray.of_binary(encoded["symbols"], self.symbol_type)
        symbols = texts.values.copy()
        gap_positions = np.flatnonzero(texts.values == self.unseen)
        matches = encoded["found"].flatten()
        n_matches = encoded["found"].value_lengths().fill_null(0).to_numpy()
        gap_offsets = np.repeat(
            gap_positions.searchsorted(texts.offsets[:-1]), n_matches
        )
        symbols[gap_positions.take(gap_offsets + matches.field("gap").to_numpy())] = (
            matches.field("symbol").to_numpy()
        )
        return RaggedArray(symbols, texts.offsets)


@dataclass(frozen=True)
class Vocabulary:
    """Maps each ``word`` to a ``symbol``: its rank by descending count, then by word. ``words`` stays distributed."""

    words: DataFrame
    spectrum: FrequencySpectrum

    @classmethod
    def fit(cls, texts: DataFrame) -> Self:
        sorted_counts = count_tokens(texts).orderBy(desc("count"), "word")
        numbered = stage(
            sorted_counts.withColumn("row_no", monotonically_increasing_id())
        )
        partition_id = f"int(shiftright(row_no, {_ROW_BITS}))"
        histogram = (
            numbered.groupBy(expr(partition_id), "count").agg(count("*")).toArrow()
        )
        partition_ids, counts, sizes = (
            column.to_numpy() for column in histogram.columns
        )
        partition_offsets = typed_array(
            (
                f"{offset}L"
                for offset in lengths_to_offsets(np.bincount(partition_ids, sizes))
            ),
            "bigint",
        )
        words = numbered.selectExpr(
            "word",
            f"{partition_offsets}[{partition_id}] + row_no % {2**_ROW_BITS} AS symbol",
        )
        negated_counts, inverse = np.unique(np.append(-counts, 0), return_inverse=True)
        return cls(
            words,
            FrequencySpectrum(
                -negated_counts,
                np.bincount(inverse, np.append(sizes, 1)).astype(np.int64),
            ),
        )

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode each row as ``doc_id``, a row hash (``draw``) and the inputs of ``FrequencySpectrum.symbols_of``."""
        oov_symbol = self.spectrum.unseen
        symbol_type = self.spectrum.symbol_type
        top_words = self.words.where(
            f"symbol < {LEXICON_WORDS} AND length(word) <= {MAX_LEXICON_WORD_BYTES}"
        ).toArrow()
        lexicon = texts.sparkSession.sparkContext.broadcast(
            (
                top_words["word"].combine_chunks(),
                np.append(top_words["symbol"].to_numpy(), oov_symbol).astype(
                    symbol_type
                ),
            )
        )

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            words, word_symbols = lexicon.value
            for batch in limit_batch_size(batches):
                tokens, doc_offsets = tokenize(batch["text"])
                token_bytes = tokens.to_binary()
                symbols = word_symbols.take(
                    pc.index_in(token_bytes, words).fill_null(len(words)).to_numpy()
                )
                is_missing = symbols == oov_symbol
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "draw": batch["draw"],
                        "symbols": RaggedArray(symbols, doc_offsets).to_binary(),
                        "unlisted": pa.ListArray.from_arrays(
                            lengths_to_offsets(is_missing)[doc_offsets],
                            token_bytes.filter(is_missing),
                        ),
                    }
                )
            pa.default_memory_pool().release_unused()

        lexicon_encoded = texts.withColumn(
            "draw", xxhash64("doc_id", "text")
        ).mapInArrow(encode_batches, _PARTIALLY_ENCODED_SCHEMA)
        staged = stage(
            lexicon_encoded.withColumn("row_no", monotonically_increasing_id())
        )
        lexicon.destroy()
        missing_words = staged.selectExpr(
            "row_no", "posexplode(unlisted) AS (gap, word)"
        )
        grouped = (
            skew_join(missing_words, self.words, ["word"], "inner")
            .repartition("row_no")
            .groupBy("row_no")
        )
        matches = grouped.agg(collect_list(struct("gap", "symbol")).alias("found"))
        return staged.join(matches, "row_no", "left").select(
            "doc_id", "draw", "symbols", "found"
        )
