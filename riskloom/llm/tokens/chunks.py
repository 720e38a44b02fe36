"""Encode text in word-sized chunks with a cache, so repeated words are tokenized only once."""

from collections.abc import Callable, Iterable
from string import ascii_letters, punctuation, whitespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.batches import RaggedArray, is_ascii_space, hash_words

TOKEN_ID_DTYPE = np.dtype("<u4")
CACHE_BYTES = 64 * 2**20

# Possible first bytes of a UTF-8 whitespace character.
_WHITESPACE_LEAD_BYTES = (*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3)
_CHUNKS_PER_CALL = 16_384


class ChunkEncoder:
    """Splits texts into chunks and calls ``encode_chunks`` to tokenize those that are not cached.

    Text is split before the last character of a whitespace run, and between an ASCII letter and punctuation, but
    never before or inside a special token. Word-level pre-tokenizers split at these positions anyway, so the ids
    match those from encoding the whole text.
    """

    def __init__(
        self,
        encode_chunks: Callable[[list[str]], RaggedArray],
        special_tokens: Iterable[str],
        cut: bool = True,
    ):
        self._cache = _ChunkCache(encode_chunks)
        # Lookup table of byte pairs, indexed as [second byte, first byte].
        split_table = np.zeros((256, 256), bool)
        split_table[:, list(whitespace.encode())] = cut
        split_table[list(_WHITESPACE_LEAD_BYTES)] = False
        split_table[
            np.ix_(list(punctuation.encode()), list(ascii_letters.encode()))
        ] = cut
        for token_bytes in (list(token.encode()) for token in special_tokens):
            split_table[token_bytes[0]] = split_table[
                token_bytes[1:], token_bytes[:-1]
            ] = False
        self._cuts_between = split_table.ravel()

    def encode(self, texts: pa.Array) -> RaggedArray:
        """Return the token ids of each text. Nulls yield no tokens, and invalid UTF-8 is treated as U+FFFD."""
        text_bytes = RaggedArray.of_binary(texts)
        byte_pairs = np.ndarray(
            len(text_bytes.values) + 1,
            "<u2",
            np.pad(text_bytes.values, 1),
            strides=(1,),
        )
        is_boundary = self._cuts_between[byte_pairs]
        is_boundary[text_bytes.offsets] = False
        after_space = is_boundary[1:] & is_ascii_space(text_bytes.values)
        is_boundary[1:] &= ~after_space
        is_boundary[:-1] |= after_space
        is_boundary[text_bytes.offsets] = True
        chunk_offsets = np.flatnonzero(is_boundary)
        chunks = (
            RaggedArray(text_bytes.values, chunk_offsets)
            .to_binary()
            .dictionary_encode()
        )
        ids = self._cache.ids_of(chunks.dictionary).take(chunks.indices)
        return RaggedArray.of_binary(ids, TOKEN_ID_DTYPE).join_rows(
            np.searchsorted(chunk_offsets, text_bytes.offsets)
        )


class _ChunkCache:
    """Caches up to ``CACHE_BYTES`` of chunks and their token ids.

    Lookups binary-search the sorted hashes, then compare bytes to rule out collisions.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], RaggedArray]):
        self._encode_chunks = encode_chunks
        # The first entry is a sentinel: it matches no chunk, and its maximal hash keeps every search in bounds.
        self._chunks = self._ids = pa.array([b""])
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._entries = np.zeros(1, np.int32)

    def ids_of(self, unique_chunks: pa.Array) -> pa.Array:
        hashes = hash_words(RaggedArray.of_binary(unique_chunks))
        order = np.argsort(hashes)
        positions = np.empty_like(order)
        positions[order] = self._hashes.searchsorted(hashes[order])
        entries = self._entries[positions]
        misses = order[
            pc.not_equal(self._chunks.take(entries), unique_chunks).to_numpy(
                zero_copy_only=False
            )[order]
        ]

        # Words with a common prefix use the same merges, so sorting them keeps the tokenizer's tables in CPU cache.
        sorted_misses = misses[pc.sort_indices(unique_chunks.take(misses)).to_numpy()]
        entries[sorted_misses] = len(self._chunks) + np.arange(len(misses))
        self._hashes = np.insert(self._hashes, positions[misses], hashes[misses])
        self._entries = np.insert(self._entries, positions[misses], entries[misses])
        self._append(unique_chunks.take(sorted_misses))
        ids = self._ids.take(entries)
        self._shrink()
        return ids

    def _append(self, chunks: pa.Array) -> None:
        texts = [
            chunk.decode(errors="replace")
            for chunk in chunks.to_numpy(zero_copy_only=False)
        ]
        batches = (
            texts[start : start + _CHUNKS_PER_CALL]
            for start in range(0, len(texts), _CHUNKS_PER_CALL)
        )
        self._ids = pa.concat_arrays(
            [self._ids, *(self._encode_chunks(batch).to_binary() for batch in batches)]
        )
        self._chunks = pa.concat_arrays([self._chunks, chunks])

    def _shrink(self) -> None:
        """Evict the newer half of the entries until the cache fits, since frequent words tend to be cached first."""
        while self._chunks.nbytes + self._ids.nbytes > CACHE_BYTES:
            half = len(self._chunks) // 2
            self._chunks, self._ids = self._chunks[:half], self._ids[:half]
            self._hashes, self._entries = (
                self._hashes[self._entries < half],
                self._entries[self._entries < half],
            )
