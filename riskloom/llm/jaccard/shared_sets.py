"""Reduce each distinct text to the shingles it shares with other texts, using corpus-wide document frequencies.

Only shared shingles contribute to an overlap, and a text with too few of them cannot match, which prunes most texts in
a typical corpus. Shingles are not shuffled as individual rows. Texts are hash-partitioned into *blocks*. Each block
sends its distinct shingles and their counts as packed arrays to range-partitioned *buckets*, and each bucket returns
one byte per shingle: its frequency *band*, the bit length of its total count. Buckets see only a truncated hash.
Collisions can inflate a shingle's frequency, but do so equally for all texts, so they never cause a missed match.
"""

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_list, collect_set, expr, sort_array, struct
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import RaggedArray
from riskloom.llm.jaccard.shingles import Similarity, build_shingle_sets

DIGEST_EXPR = "unhex(sha2(text, 256))"

_SHARED_SET_SCHEMA = pa.schema(
    {
        "digest": pa.binary(),
        "node": pa.int64(),
        "size": pa.int64(),
        "n_shared": pa.int64(),
        "family": pa.int64(),
        "shingles": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


def build_shared_shingle_sets(
    texts: DataFrame, n_blocks: int, similarity: Similarity
) -> DataFrame:
    """Return one row per distinct text with its ``digest``, a numeric ``node`` id, and its shingle set ``size``.

    A text that may have a match also gets its shared ``shingles``, their count ``n_shared``, the smallest of them as
    the blocking key ``family``, and a ``prefix`` for prefix filtering: enough of its rarest shared shingles that the
    prefixes of any two matching texts must intersect.
    """
    bucket_bits = min((n_blocks - 1).bit_length() or 1, 32)

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, block_texts in zip(batch["block"], batch["texts"], strict=True):
                yield _count_block_shingles(
                    block,
                    build_shingle_sets(block_texts.values, similarity.shingle_words),
                    bucket_bits,
                )

    def prune_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, block_texts, bands in zip(*batch.columns, strict=True):
                yield _drop_singleton_shingles(
                    block.as_py(),
                    block_texts.values,
                    RaggedArray.of_binary(bands.values).values,
                    similarity,
                )

    block_id = expr(f"pmod(xxhash64(text), {n_blocks})").alias("block")
    blocks = texts.groupBy(block_id).agg(collect_set("text").alias("texts"))
    partial_counts = blocks.mapInArrow(
        count_shingles, "bucket bigint, block bigint, keys binary, counts binary"
    )
    bucket_bands = partial_counts.groupBy("bucket").applyInArrow(
        _merge_shingle_counts, "bucket bigint, block bigint, bands binary"
    )
    ordered_bands = sort_array(collect_list(struct("bucket", "bands")))["bands"].alias(
        "answers"
    )
    with_bands = blocks.join(
        bucket_bands.groupBy("block").agg(ordered_bands), "block", "left"
    )
    with_bands = with_bands.selectExpr(
        "block", "texts", "coalesce(answers, array()) AS answers"
    )
    return with_bands.mapInArrow(prune_shingles, from_arrow_schema(_SHARED_SET_SCHEMA))


def _count_block_shingles(
    block: pa.Scalar, sets: RaggedArray, bucket_bits: int
) -> pa.RecordBatch:
    """Count a block's shingles. A shingle's leading bits select its bucket, and the next 32 are its key within it."""
    shingles, counts = np.unique(sets.values, return_counts=True)
    buckets = (shingles >> (64 - bucket_bits)).view(np.int64)
    offsets = np.flatnonzero(np.diff(buckets, prepend=-1, append=-2))
    return pa.record_batch(
        {
            "bucket": buckets[offsets[:-1]],
            "block": pa.repeat(block, len(offsets) - 1),
            "keys": RaggedArray(
                (shingles >> (32 - bucket_bits)).astype(np.uint32), offsets
            ).to_binary(),
            "counts": RaggedArray(
                np.minimum(counts, 255).astype(np.uint8), offsets
            ).to_binary(),
        }
    )


def _merge_shingle_counts(tallies: pa.Table) -> pa.Table:
    keys = RaggedArray.of_binary(tallies["keys"].combine_chunks(), np.uint32)
    inverse = _unique_inverse(keys.values)
    totals = np.bincount(
        inverse, RaggedArray.of_binary(tallies["counts"].combine_chunks()).values
    )
    bands = np.frexp(totals)[1].astype(np.uint8)[inverse]
    return tallies.select(["bucket", "block"]).append_column(
        "bands", RaggedArray(bands, keys.offsets).to_binary()
    )


def _unique_inverse(keys: np.ndarray) -> np.ndarray:
    """Return the inverse indices of ``numpy.unique`` using a direct sort, which is much faster than an argsort."""
    packed = np.sort(
        keys.astype(np.uint64) << 32 | np.arange(len(keys), dtype=np.uint64)
    )
    inverse = np.zeros(len(keys), np.int64)
    inverse[(packed[1:] & 0xFFFFFFFF).view(np.int64)] = np.cumsum(
        np.diff(packed >> 32) != 0
    )
    return inverse


def _drop_singleton_shingles(
    block: int, texts: pa.Array, bands: np.ndarray, similarity: Similarity
) -> pa.RecordBatch:
    """Build a block's output rows, dropping shingles that occur in only one text.

    ``bands`` is aligned with the block's sorted distinct shingles; band 1 marks the singletons.
    """
    sets = build_shingle_sets(texts, similarity.shingle_words)
    shared = np.append(
        np.unique(sets.values, return_counts=True)[0][bands > 1], ~np.uint64(0)
    )
    shared_bands = np.append(bands[bands > 1], np.uint8(2))
    digests = [hashlib.sha256(text).digest() for text in RaggedArray.of_binary(texts)]

    rows = []
    for local_id, (digest, shingles) in enumerate(
        sorted(zip(digests, sets, strict=True), key=lambda pair: pair[0])
    ):
        row = {"digest": digest, "node": block << 32 | local_id, "size": len(shingles)}
        positions = shared.searchsorted(shingles)
        positions = positions[shared[positions] == shingles]
        prefix_length = len(positions) - similarity.least_overlap(len(shingles)) + 1
        if len(shingles) and prefix_length > 0:
            retained = shared[positions].view(np.int64)
            prefix = retained[
                np.argsort(shared_bands[positions], kind="stable")[:prefix_length]
            ]
            row |= {
                "n_shared": len(retained),
                "family": retained[0],
                "shingles": retained.tobytes(),
                "prefix": prefix,
            }
        rows.append(row)
    return pa.RecordBatch.from_pylist(rows, _SHARED_SET_SCHEMA)
