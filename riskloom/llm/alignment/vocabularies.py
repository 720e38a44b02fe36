"""A common interface to byte-level and SentencePiece tokenizers, for encoding text and mapping token ids to bytes."""

import json
from collections.abc import Callable
from dataclasses import dataclass
from itertools import chain
from string import punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from riskloom.llm.batches import RaggedArray
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE, ChunkEncoder
from riskloom.llm.tokens.pretrained import load_encoder

_SPACE_MARKER = "▁"
# A private-use character that appears in no piece. It separates a chunk from SentencePiece's dummy prefix space.
_GUARD_CHAR = "\U0010fffd"
# Byte-level vocabularies map these bytes to the same code point, and all other bytes to code points from U+0100 up.
_PRINTABLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# If chunking changes how this text is encoded, the model is context-dependent and is given whole texts instead.
_PROBE_TEXT = "It's a   test,\n\nof 12 345\twords. \n Één  ﬁne é\r\n'way'.Really?! "


@dataclass(frozen=True)
class TokenizerAdapter:
    """A library-independent tokenizer wrapper.

    ``encode`` adds no prefix or special tokens, and treats special tokens in the input as plain text.
    ``spellings`` holds the bytes of each token, indexed by token id.
    """

    encode: Callable[[pa.Array], RaggedArray]
    spellings: pa.Array

    def spells(self, ids: RaggedArray, texts: pa.Array) -> pa.Array:
        """Check whether each row of token ids decodes to the exact bytes of its text."""
        decoded = RaggedArray.of_binary(self.spellings.take(ids.values)).join_rows(
            ids.offsets
        )
        return pc.equal(decoded.to_binary(), texts)


def is_json(definition: bytes) -> bool:
    return definition.lstrip().startswith(b"{")


def load_token_bytes(definition: bytes) -> list[bytes]:
    """Return each token's bytes, indexed by id, from a byte-level ``tokenizer.json`` or a SentencePiece model."""
    if not is_json(definition):
        model = SentencePieceProcessor(model_proto=definition)
        pieces = enumerate(map(model.id_to_piece, range(len(model))))
        return [
            (
                bytes.fromhex(piece[3:5])
                if model.is_byte(token_id)
                else piece.replace(_SPACE_MARKER, " ").encode()
            )
            for token_id, piece in pieces
        ]
    unprintable = (byte for byte in range(256) if byte not in _PRINTABLE_BYTES)
    char_to_byte = {chr(byte): byte for byte in _PRINTABLE_BYTES} | dict(
        zip(map(chr, range(256, 512)), unprintable)
    )
    config = json.loads(definition)
    added_tokens = {
        token["id"]: token["content"].encode() for token in config["added_tokens"]
    }
    vocab = {
        token_id: token
        for token, token_id in config["model"]["vocab"].items()
        if token_id not in added_tokens
    }
    id_to_bytes = {
        token_id: bytes(map(char_to_byte.__getitem__, token))
        for token_id, token in vocab.items()
    } | added_tokens
    return [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]


def load_speller(definition: bytes) -> TokenizerAdapter:
    token_bytes = load_token_bytes(definition)
    encode = (
        _build_byte_level_encoder(definition)
        if is_json(definition)
        else _build_sentencepiece_encoder(definition, token_bytes)
    )
    return TokenizerAdapter(encode, pa.array(token_bytes, pa.binary()))


def _build_byte_level_encoder(definition: bytes) -> Callable[[pa.Array], RaggedArray]:
    config = json.loads(definition)
    config["added_tokens"] = [
        token for token in config["added_tokens"] if not token["special"]
    ]
    return load_encoder(json.dumps(config)).encode


def _build_sentencepiece_encoder(
    definition: bytes, token_bytes: list[bytes]
) -> Callable[[pa.Array], RaggedArray]:
    """Build a SentencePiece encoder that splits texts into chunks and caches their token ids.

    SentencePiece applies merges across the whole text, which is slow. However, a merge never joins two bytes that are
    not adjacent in any piece, so texts can be split at such byte pairs, before whitespace and punctuation. Repeated
    chunks are then encoded only once.
    """
    model = SentencePieceProcessor(model_proto=definition)
    n_guard_ids = len(model.encode(_GUARD_CHAR))

    def encode_chunks(chunks: list[str]) -> RaggedArray:
        ids = [
            encoded[n_guard_ids:]
            for encoded in model.encode(
                [_GUARD_CHAR + chunk for chunk in chunks], num_threads=1
            )
        ]
        return RaggedArray.of_lengths(
            np.fromiter(chain.from_iterable(ids), TOKEN_ID_DTYPE), list(map(len, ids))
        )

    cached_encoder = ChunkEncoder(encode_chunks, special_tokens=[], cut=False)
    # Indexed as [second byte, first byte].
    can_split = np.zeros((256, 256), bool)
    can_split[list((whitespace + punctuation).encode())] = True
    for piece_bytes in map(list, token_bytes):
        can_split[piece_bytes[1:], piece_bytes[:-1]] = False

    def encode(texts: pa.Array) -> RaggedArray:
        data = RaggedArray.of_binary(texts)
        byte_pairs = np.ndarray(
            len(data.values) + 1, "<u2", np.pad(data.values, 1), strides=(1,)
        )
        is_boundary = can_split.ravel()[byte_pairs]
        is_boundary[data.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return cached_encoder.encode(
            RaggedArray(data.values, boundaries).to_binary()
        ).join_rows(boundaries.searchsorted(data.offsets))

    return (
        encode
        if encode(pa.array([f" {_PROBE_TEXT}"])).values.tolist()
        == model.encode(_PROBE_TEXT)
        else cached_encoder.encode
    )
