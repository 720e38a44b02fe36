import hashlib
import random
from collections import Counter
from functools import cache
from itertools import accumulate, groupby

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm.alignment import Alignment, corpus_alignment
from riskloom.llm.queries import (
    BYTE_TOKENIZER_FILE,
    SENTENCEPIECE_MODEL_FILE,
    tokenizer_alignment,
)
from riskloom.llm.tokens.pretrained import tokenizer_file
from tests.llm.corpora import (
    documents,
    generate_text,
    row_counts,
    read_texts,
    write_documents,
)


@cache
def libraries() -> tuple[Tokenizer, SentencePieceProcessor]:
    byte_tokenizer = Tokenizer.from_file(tokenizer_file(BYTE_TOKENIZER_FILE))
    byte_tokenizer.encode_special_tokens = True
    return byte_tokenizer, SentencePieceProcessor(
        model_file=tokenizer_file(SENTENCEPIECE_MODEL_FILE)
    )


def reference_alignment(
    text: str | None,
) -> tuple[list[tuple[int, int]], list[str], int, int]:
    """Tokenize the full text with both libraries and return the aligned id pairs, serialized groups and both token counts."""
    byte_tokenizer, sp_tokenizer = libraries()
    encoding_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text or "")
    piece_bytes = [
        (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace("▁", " ").encode()
        )
        for token_id, piece in zip(
            ids_b, map(sp_tokenizer.id_to_piece, ids_b), strict=True
        )
    ]
    if not text or b"".join(piece_bytes) != f" {text}".encode():
        return [], [], 0, 0
    tokenizations = ((encoding_a.ids, encoding_a.tokens), (ids_b, piece_bytes))
    byte_to_token = (
        [i for i, token in enumerate(tokens) for _ in token]
        for _, tokens in tokenizations
    )
    links = [
        (tokenizations[0][0][index_a], ids_b[index_b])
        for index_a, index_b in set(zip(*byte_to_token, strict=True))
    ]
    shared_boundaries = set(accumulate(map(len, encoding_a.tokens))) & set(
        accumulate(map(len, piece_bytes))
    )
    serialized_groups = []
    for ids, tokens in tokenizations:
        group_ids = accumulate(
            (end in shared_boundaries for end in accumulate(map(len, tokens))),
            initial=0,
        )
        grouped = groupby(zip(ids, group_ids), key=lambda pair: pair[1])
        serialized_groups.append(
            [",".join(str(token_id) for token_id, _ in group) for _, group in grouped]
        )
    return (
        links,
        list(map("|".join, zip(*serialized_groups, strict=True))),
        len(encoding_a),
        len(ids_b),
    )


def expected_rows(rows) -> Counter:
    alignments = [reference_alignment(text) for _, text in rows]
    pair_counts = Counter(pair for links, *_ in alignments for pair in set(links))
    max_counts = Counter()
    for (id_a, _), count in pair_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    expected = Counter()
    for (doc_id, _), (links, groups, n_a, n_b) in zip(rows, alignments, strict=True):
        n_best = sum(pair_counts[pair] == max_counts[pair[0]] for pair in links)
        count_sum = sum(map(pair_counts.get, links))
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if links else ""
        expected[
            doc_id, n_a, n_b, len(groups), len(links), n_best, count_sum, digest
        ] += 1
    return expected


def test_alignment_matches_byte_level_reference(spark, corpus_dir):
    assert row_counts(tokenizer_alignment(spark, corpus_dir)) == expected_rows(
        read_texts(corpus_dir)
    )


def test_multi_pass_alignment_handles_edge_cases_and_skewed_duplicates(
    spark, tmp_path, monkeypatch, as_if_huge
):
    monkeypatch.setattr(corpus_alignment, "PAIRS_PER_PASS", 400)
    monkeypatch.setattr(corpus_alignment, "IDS_AT_ONCE", 50)
    rng = random.Random(13)
    fragments = [
        *"   \n\t.,'-(é中😀ﬁ1",
        "    ",
        "the",
        "ing",
        "'s",
        "://",
        "<s>",
        "<0x41>",
        "<|endoftext|>",
        "é",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(400)]
    rows = list(
        enumerate(
            [
                *texts,
                *[generate_text(1, 20)] * 200,
                "marked ▁ space",
                " ",
                "a" + " " * 70,
            ]
        )
    )
    assert row_counts(
        tokenizer_alignment(spark, write_documents(tmp_path, rows))
    ) == expected_rows(rows)


@pytest.mark.parametrize("second", [SENTENCEPIECE_MODEL_FILE, BYTE_TOKENIZER_FILE])
def test_duplicates_are_tokenized_once_but_counted_individually(spark, second):
    docs = documents(spark, [(doc_id, "the the") for doc_id in range(7)] + [(7, "the")])
    alignment = Alignment.of(
        docs, tokenizer_file(BYTE_TOKENIZER_FILE), tokenizer_file(second)
    )
    assert sorted(row.copies for row in alignment.texts.collect()) == [1, 7]
    assert [row[2:] for row in alignment.pair_counts().collect()] == [(8, True)]
