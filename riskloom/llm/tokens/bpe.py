"""Byte-level BPE encoding and decoding from a ``tokenizer.json``.

The ``tokenizers`` library is only used to determine which characters it treats as letters and digits, since that
depends on its Unicode version.
"""

import json
import sys
from collections.abc import Callable, Iterator
from functools import cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Regex, normalizers

from riskloom.llm.batches import (
    RaggedArray,
    limit_batch_size,
    lengths_to_offsets,
    broadcast_lazy,
)
from riskloom.llm.corpus import alias_passthrough_columns, select_texts
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from riskloom.llm.tokens.merges import MergeTable
from riskloom.runtime import spread

# The pre-tokenization regex that byte-level tokenizers use to split text into words.
WORD_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
# In the vocabulary, these bytes map to their own code points; the rest map to U+0100 onwards.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))


def encode_documents(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id`` and the token ``ids`` of the full text for each row. Null or empty text yields no tokens.

    Special tokens are not added, but any that appear in the text are encoded to their ids. There is no truncation or
    padding. Document ids are passed through, so they may be null or duplicated.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": get_codec().encode(batch["text"]).to_binary(),
                }
            )

    return spread(select_texts(docs)).mapInArrow(
        encode_batches, "doc_id bigint, ids binary"
    )


def decode_documents(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``doc_id``, ``ids`` and the decoded ``text``, including special tokens, for each row.

    Null or empty ``ids`` decode to empty text, out-of-vocabulary ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    get_codec = _broadcast_codec(encoded.sparkSession, tokenizer_path)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in limit_batch_size(batches, "ids"):
            yield batch.append_column(
                "text",
                get_codec().decode(RaggedArray.of_binary(batch["ids"], TOKEN_ID_DTYPE)),
            )

    df = alias_passthrough_columns(encoded, "doc_id", "ids").selectExpr(
        "bigint(doc_id) AS doc_id", "ids"
    )
    return df.mapInArrow(decode_batches, "doc_id bigint, ids binary, text string")


class ByteLevelBpe:
    """Batch encoder and decoder built from a tokenizer's vocabulary, merges and special tokens."""

    def __init__(self, definition: str, pattern: str | None = None):
        config = json.loads(definition)
        _validate_byte_level_bpe(config)
        vocabulary = config["model"]["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in config["model"]["merges"]
        )
        self._merges = MergeTable(
            [(vocabulary[a], vocabulary[b], vocabulary[a + b]) for a, b in pairs]
        )

        spare_code_points = iter(range(0x100, 0x200))
        byte_chars = [
            chr(byte if byte in _PRINTABLE_BYTES else next(spare_code_points))
            for byte in range(256)
        ]
        self._byte_ids = np.array(
            [vocabulary[char] for char in byte_chars], TOKEN_ID_DTYPE
        )

        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._special_tokens = pa.array(special_tokens, pa.string())
        self._special_ids = pa.array(
            [token_id.to_bytes(4, "little") for token_id in special_tokens.values()],
            pa.binary(),
        )
        self._special = regex.compile(
            r"(\L<tokens>)" if special_tokens else "(?!)",
            tokens=[*special_tokens],
            ignore_unused=True,
        )
        self._ascii_word = regex.compile(WORD_PATTERN)
        self._word = regex.compile(pattern or word_pattern())
        self._encoder = ChunkEncoder(
            self._encode_chunks,
            special_tokens,
            cut=not any(map(str.isspace, "".join(special_tokens))),
        )

        char_to_byte = {ord(char): byte for byte, char in enumerate(byte_chars)}
        id_to_bytes = {
            token_id: token.translate(char_to_byte).encode("latin-1")
            for token, token_id in vocabulary.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in special_tokens.items()
        }
        self._spellings = pa.array(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 2)]
        )

    def encode(self, texts: pa.Array) -> RaggedArray:
        return self._encoder.encode(texts)

    def decode(self, ids: RaggedArray) -> pa.Array:
        token_bytes = self._spellings.take(
            np.minimum(ids.values, len(self._spellings) - 1)
        )
        texts = RaggedArray.of_binary(token_bytes).join_rows(ids.offsets)
        return pa.array([str(text, "utf-8", "replace") for text in texts], pa.string())

    def _encode_chunks(self, chunks: list[str]) -> RaggedArray:
        words_by_chunk = [self._split(chunk) for chunk in chunks]
        words = pa.array(chain.from_iterable(words_by_chunk), pa.string())
        word_bytes = RaggedArray.of_binary(words)
        merged = self._merges.apply(
            RaggedArray(self._byte_ids[word_bytes.values], word_bytes.offsets)
        )
        ids = pc.coalesce(
            self._special_ids.take(pc.index_in(words, self._special_tokens)),
            merged.to_binary(),
        )
        return RaggedArray.of_binary(ids, TOKEN_ID_DTYPE).join_rows(
            lengths_to_offsets(list(map(len, words_by_chunk)))
        )

    def _split(self, text: str) -> list[str]:
        words = []
        word_regex = self._ascii_word if text.isascii() else self._word
        for index, part in enumerate(self._special.split(text)):
            words += [part] if index % 2 else word_regex.findall(part)
        return words


@cache
def word_pattern() -> str:
    """Return ``WORD_PATTERN`` restricted to the letters and digits that ``tokenizers`` recognizes.

    The library treats characters newer than its Unicode version as symbols.
    """
    all_chars = "".join(map(chr, range(sys.maxunicode + 1)))
    pattern = f"(?V1){WORD_PATTERN}"
    for category in (r"\p{L}", r"\p{N}"):
        category_chars = "".join(regex.findall(f"{category}+", all_chars))
        unrecognized = np.array(
            [
                *map(
                    ord,
                    normalizers.Replace(Regex(f"{category}+"), "").normalize_str(
                        category_chars
                    ),
                )
            ]
        )
        if len(unrecognized):
            runs = np.split(unrecognized, np.flatnonzero(np.diff(unrecognized) > 1) + 1)
            ranges = "".join(f"{chr(run[0])}-{chr(run[-1])}" for run in runs)
            pattern = pattern.replace(category, f"[{category}--[{ranges}]]")
    return pattern


def _broadcast_codec(spark: SparkSession, path: str) -> Callable[[], ByteLevelBpe]:
    definition = Path(path).read_text(encoding="utf-8")
    _validate_byte_level_bpe(json.loads(definition))
    return broadcast_lazy(spark, ByteLevelBpe, definition, word_pattern())


def _validate_byte_level_bpe(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *map(
            model.get,
            (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            ),
        ),
        *(
            token[option]
            for token in config["added_tokens"]
            for option in ("lstrip", "rstrip", "single_word")
        ),
    )
    if (model.get("type"), pre_tokenizer.get("type")) != ("BPE", "ByteLevel") or any(
        unsupported_options
    ):
        raise ValueError(
            "Only plain byte-level BPE is supported: no normalizer, prefix, suffix, stripping or dropout."
        )
