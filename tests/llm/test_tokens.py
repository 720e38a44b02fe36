"""Tests for encoding, packing and token files, using ``tokenizers`` output on whole texts as the reference."""

import hashlib
import json
import sys
import zlib
from collections import Counter
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from riskloom.llm import batches, queries
from riskloom.llm.batches import RaggedArray
from riskloom.llm.queries import BYTE_TOKENIZER_FILE, WORD_TOKENIZER_FILE
from riskloom.llm.tokens import chunks
from riskloom.llm.tokens.bpe import ByteLevelBpe, encode_documents
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE
from riskloom.llm.tokens.id_files import read_token_files, write_token_files
from riskloom.llm.tokens.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from riskloom.llm.tokens.pretrained import load_encoder, tokenizer_file
from riskloom.llm.tokens.simple8b import (
    IDS_PER_BLOCK,
    SELECTOR_COUNTS,
    ESCAPE_CODE,
    SELECTOR_BIT_WIDTHS,
    EncodedIds,
)
from tests.llm.corpora import documents, generate_text, row_counts, read_texts
from tests.support import to_pandas

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0 　'sdAΣİé7²!.|<́中\U0001f600",
    " ",
    "the",
    "'ll",
    "<|endoftext|>",
]
texts = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join), max_size=6
)
hypothesis_settings = settings(
    max_examples=300, deadline=None, derandomize=True, database=None
)


@cache
def definition(name: str) -> str:
    return Path(tokenizer_file(name)).read_text(encoding="utf-8")


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_str(definition(name))


@cache
def encoder(kind, name: str):
    return kind(definition(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, TOKEN_ID_DTYPE).tobytes()


def encoded(text_encoder, batch: list[str]) -> list[list[int]]:
    return [ids.tolist() for ids in text_encoder.encode(pa.array(batch, pa.string()))]


@pytest.mark.parametrize(
    ("kind", "name"),
    [
        (ByteLevelBpe, BYTE_TOKENIZER_FILE),
        (load_encoder, BYTE_TOKENIZER_FILE),
        (load_encoder, WORD_TOKENIZER_FILE),
    ],
)
@hypothesis_settings
@given(batch=texts)
def test_encoding_matches_reference_for_mixed_whitespace_and_scripts(kind, name, batch):
    assert encoded(encoder(kind, name), batch) == [
        reference_token_ids(name, text) for text in batch
    ]


def test_pre_tokenization_matches_reference_for_every_character():
    characters = regex.findall(
        r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, range(sys.maxunicode + 1)))
    )
    # The contraction is split off as its own pre-token only after a letter or digit.
    batch = [
        "'s".join(characters[start : start + 1000]) + "'s"
        for start in range(0, len(characters), 1000)
    ]
    assert encoded(encoder(ByteLevelBpe, BYTE_TOKENIZER_FILE), batch) == [
        reference_token_ids(BYTE_TOKENIZER_FILE, t) for t in batch
    ]


def test_merges_match_reference_around_short_word_threshold():
    batch = [
        (pattern * length)[:length]
        for pattern in ("a", "=", "thethe", "ab ", "é中")
        for length in (47, 96, 97, 700)
    ]
    assert encoded(encoder(ByteLevelBpe, BYTE_TOKENIZER_FILE), batch) == [
        reference_token_ids(BYTE_TOKENIZER_FILE, t) for t in batch
    ]


def test_cache_overflow_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(chunks, "CACHE_BYTES", 500)
    for text in (generate_text(seed, 200) for seed in range(4)):
        assert encoded(encoder(load_encoder, BYTE_TOKENIZER_FILE), [text]) == [
            reference_token_ids(BYTE_TOKENIZER_FILE, text)
        ]


def test_context_dependent_tokenizer_encodes_whole_texts():
    config = json.loads(definition(BYTE_TOKENIZER_FILE))
    config["pre_tokenizer"]["add_prefix_space"] = True
    expected = Tokenizer.from_str(json.dumps(config)).encode("one\ntwo").ids
    assert encoded(load_encoder(json.dumps(config)), ["one\ntwo"]) == [expected]


@hypothesis_settings
@given(st.lists(st.integers(0, 400) | st.integers(50_200, 50_300), max_size=12))
def test_decoding_matches_reference_for_arbitrary_ids(ids):
    decoded = encoder(ByteLevelBpe, BYTE_TOKENIZER_FILE).decode(
        RaggedArray.of_lengths(np.array(ids, TOKEN_ID_DTYPE), [len(ids)])
    )
    assert decoded.to_pylist() == [
        library(BYTE_TOKENIZER_FILE).decode(ids, skip_special_tokens=False)
    ]


def test_rejects_non_byte_level_tokenizer(odd_docs):
    with pytest.raises(ValueError, match="byte-level"):
        encode_documents(odd_docs, tokenizer_file(WORD_TOKENIZER_FILE))


def test_bpe_round_trip_preserves_documents(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_texts(corpus_dir):
        ids = reference_token_ids(BYTE_TOKENIZER_FILE, text)
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (as_bytes(ids), (text or "").encode())
        )
        expected[doc_id, len(ids), *digests] += 1
    assert row_counts(queries.bpe_round_trip(spark, corpus_dir)) == expected


@hypothesis_settings
@given(st.lists(st.integers(1, 20), max_size=40))
def test_first_fit_decreasing_matches_linear_scan(sizes):
    loads, expected = [0] * len(sizes), {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        bin_index = next(i for i, load in enumerate(loads) if load + sizes[item] <= 20)
        expected[item] = bin_index, loads[bin_index]
        loads[bin_index] += sizes[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(sizes, 20), strict=True))) == expected
    )


def test_packing_includes_every_token_once_and_leaves_no_gaps(spark, corpus_dir):
    expected = Counter()
    for doc_id, text in read_texts(corpus_dir):
        ids = [*reference_token_ids(WORD_TOKENIZER_FILE, text), 1]
        for start in range(0, len(ids), 2048):
            piece = ids[start : start + 2048]
            expected[
                doc_id, start, len(piece), zlib.crc32(as_bytes(piece)), len(ids)
            ] += 1
    pieces = sorted(
        queries.packed_pieces(spark, corpus_dir).collect(),
        key=lambda piece: piece["offset"],
    )
    assert Counter(piece[:5] for piece in pieces) == expected

    sequence_lengths = Counter()
    for piece in pieces:
        assert (
            piece["offset"]
            == sequence_lengths[piece["sequence_id"]]
            <= 2048 - piece["length"]
        )
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert sequence_lengths.total() >= 0.98 * 2048 * (len(sequence_lengths) - 1)


def test_groups_are_packed_independently_and_assembled_with_padding(spark):
    rows = [(doc_id, generate_text(doc_id, 1 + doc_id % 9)) for doc_id in range(300)]
    pieces = pack_documents(
        documents(spark, rows),
        tokenizer_file(WORD_TOKENIZER_FILE),
        100,
        end_id=1,
        group_bytes=4000,
    )
    sequences = assemble_sequences(pieces, 100, pad_id=7).collect()
    assert len({sequence["sequence_id"] >> 32 for sequence in sequences}) > 3

    actual = Counter()
    for _, n_tokens, piece_lengths, data in sequences:
        *parts, padding = np.split(
            np.frombuffer(data, TOKEN_ID_DTYPE), np.cumsum(piece_lengths)
        )
        assert padding.tolist() == (
            [] if n_tokens.bit_count() == 1 else [7] * (100 - n_tokens)
        )
        actual.update(part.tobytes() for part in parts)
    assert actual == Counter(
        as_bytes([*reference_token_ids(WORD_TOKENIZER_FILE, text), 1])
        for _, text in rows
    )


def test_duplicate_rows_are_distributed_across_groups(spark, as_if_huge):
    duplicates_df = spark.range(0, 2000, 1, 20).selectExpr(
        "id div 9999 AS doc_id", "'kal vik' AS text"
    )
    pieces = to_pandas(
        pack_documents(
            duplicates_df,
            tokenizer_file(WORD_TOKENIZER_FILE),
            64,
            end_id=1,
            group_bytes=2000,
        )
    )
    assert (
        len(pieces) == 2000
        and (pieces["sequence_id"] // 2**32).value_counts().max() <= 500
    )


@hypothesis_settings
@given(
    st.lists(st.tuples(st.integers(0, 32), st.integers(1, 700)), max_size=6), st.data()
)
def test_simple8b_decodes_any_range_losslessly(runs, data):
    rng = np.random.default_rng(0)
    ids = np.concatenate(
        [
            [ESCAPE_CODE - 1, ESCAPE_CODE],
            *(rng.integers(2**bits, size=n) for bits, n in runs),
        ]
    ).astype(TOKEN_ID_DTYPE)
    encoded_ids = EncodedIds.encode(ids)
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert np.array_equal(encoded_ids.decode(0, len(ids)), ids) and np.array_equal(
        encoded_ids.decode(start, end), ids[start:end]
    )


@pytest.mark.parametrize("selector", [0, *range(2, 13)])
def test_simple8b_uses_densest_selector_for_bit_width(selector):
    words = EncodedIds.encode(
        np.full(IDS_PER_BLOCK, 2 ** SELECTOR_BIT_WIDTHS[selector] - 1, TOKEN_ID_DTYPE)
    ).main.values
    assert (words[: IDS_PER_BLOCK // SELECTOR_COUNTS[selector]] >> 60 == selector).all()


def test_token_file_round_trip_orders_documents_by_id(
    spark, corpus_dir, as_if_huge, monkeypatch
):
    monkeypatch.setattr(batches, "BATCH_BYTES", 20_000)
    rows = sorted(
        queries.token_file_round_trip(spark, corpus_dir).collect(),
        key=lambda row: row["start"],
    )
    tokenized_docs = [
        (doc_id, [*reference_token_ids(BYTE_TOKENIZER_FILE, text), 2])
        for doc_id, text in read_texts(corpus_dir)
    ]
    expected = Counter(
        (doc_id, len(ids), zlib.crc32(as_bytes(ids))) for doc_id, ids in tokenized_docs
    )
    assert (
        Counter((row["doc_id"], row["n_tokens"], row["ids_crc32"]) for row in rows)
        == expected
    )
    assert rows == sorted(rows, key=lambda row: (row["doc_id"] is None, row["doc_id"]))
    assert [row["start"] for row in rows] == np.cumsum(
        [0, *(row["n_tokens"] for row in rows)]
    )[:-1].tolist()


def test_doc_id_range_read_matches_filtered_full_scan(spark, tmp_path):
    rows = [(3 * i, generate_text(i, 200)) for i in range(60)] + [(None, "last")]
    write_token_files(
        documents(spark, rows),
        str(tmp_path),
        tokenizer_file(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    full_df = read_token_files(spark, str(tmp_path))
    for first, last in ((40, 99), (4, 5)):
        range_df = read_token_files(spark, str(tmp_path), doc_ids=(first, last))
        assert row_counts(range_df) == row_counts(
            full_df.where(f"doc_id BETWEEN {first} AND {last}")
        )
