"""Pack documents into fixed-length training sequences using first-fit decreasing bin packing.

Documents are randomly assigned to groups of a few megabytes, and each group is tokenized and packed independently.
This bounds task memory, randomizes the corpus order for training, and needs only one shuffle of the text, which is
smaller than its token ids.
"""

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, sort_array, struct

from riskloom.llm.batches import RaggedArray, lengths_to_offsets, positions_within_rows
from riskloom.llm.corpus import select_texts
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE
from riskloom.llm.tokens.pretrained import broadcast_encoder
from riskloom.operators.joins import find_hot_keys

GROUP_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 16
_PIECE_SCHEMA = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, sequence_id bigint, offset bigint, ids binary"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    max_tokens: int,
    end_id: int,
    group_bytes: int = GROUP_BYTES,
    seed: int = 0,
) -> DataFrame:
    """Return one row per document piece, with its token ``ids`` and assigned ``sequence_id`` and ``offset``.

    Each document is tokenized and terminated with ``end_id``, for ``doc_tokens`` in total, so null or empty text
    yields just ``end_id``. Only documents longer than ``max_tokens`` are split, into full sequences plus a remainder;
    ``start`` and ``length`` locate a piece within its document. The pieces of a sequence are contiguous from offset
    0. Sequence ids are not consecutive. Rows with a null or duplicate ``doc_id`` are packed like any others. Ties in
    length are broken by a hash seeded with ``seed``.
    """
    texts = select_texts(docs)
    total_bytes = (
        texts.selectExpr(f"sum(octet_length(text) + {_ROW_OVERHEAD_BYTES}L)").first()[0]
        or 1
    )
    # Exact duplicates would all hash to the same group, so salt null and hot ids with the source partition id.
    hot_keys = find_hot_keys(texts, ["doc_id"])
    salt = f"IF(doc_id IS NULL OR {hot_keys.condition if hot_keys else 'false'}, spark_partition_id(), 0)"
    hashed = texts.selectExpr("*", f"xxhash64({seed}, doc_id, text, {salt}) AS draw")
    grouped = hashed.selectExpr(
        "*", f"pmod(draw, {math.ceil(total_bytes / group_bytes)}) AS group_no"
    )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        group = group.sort_by("draw")
        ids = get_encoder().encode(group["text"].combine_chunks()).ending_with(end_id)
        n_pieces = -(-ids.lengths // max_tokens)
        doc_indices = np.repeat(np.arange(len(ids)), n_pieces)
        starts = positions_within_rows(n_pieces) * max_tokens
        lengths = np.minimum(ids.lengths[doc_indices] - starts, max_tokens)
        bins, offsets = first_fit_decreasing(lengths.tolist(), max_tokens)
        return pa.table(
            {
                "doc_id": group["doc_id"].take(doc_indices),
                "start": starts,
                "length": lengths,
                "doc_tokens": ids.lengths[doc_indices],
                "sequence_id": key[0].as_py() << 32 | np.array(bins),
                "offset": offsets,
                "ids": RaggedArray(ids.values, lengths_to_offsets(lengths)).to_binary(),
            }
        )

    return grouped.groupBy("group_no").applyInArrow(pack_group, _PIECE_SCHEMA)


def assemble_sequences(pieces: DataFrame, max_tokens: int, pad_id: int) -> DataFrame:
    """Concatenate pieces into one row per ``sequence_id``, with ``n_tokens``, ``piece_lengths`` and ``ids``.

    Sequences are padded to ``max_tokens`` unless their length is a power of two, which can be batched as is.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "length", "ids"))).alias(
        "pieces"
    )
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces
    )
    concatenated = "aggregate(pieces.ids, X'', (so_far, more) -> concat(so_far, more))"
    n_bytes = f"int({TOKEN_ID_DTYPE.itemsize} * IF(bit_count(n_tokens) = 1, n_tokens, {max_tokens}))"
    padded = f"rpad({concatenated}, {n_bytes}, X'{np.array(pad_id, TOKEN_ID_DTYPE).tobytes().hex()}')"
    return sequences.selectExpr(
        "sequence_id", "n_tokens", "pieces.length AS piece_lengths", f"{padded} AS ids"
    )


def first_fit_decreasing(
    sizes: Sequence[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Assign items, largest first, to the first bin that fits, and return each item's bin and offset within it.

    Each node of a tournament tree stores the maximum free space in its subtree, so one descent finds that bin.
    """
    n_leaves = 1 << len(sizes).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    for item in sorted(range(len(sizes)), key=sizes.__getitem__, reverse=True):
        size, node = sizes[item], 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < size)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= size
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
