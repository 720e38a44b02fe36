"""Read and write a tokenized corpus as files of Simple-8b encoded token ids, sorted by ascending ``doc_id``.

Each task writes one *part*, a file of *segments*. A segment holds a few megabytes of consecutive documents: their
ids and lengths, the two streams of encoded words, and each stream's block offsets. The container format is
uncompressed Parquet, so Spark can commit the files on any storage backend and prune segments by ``doc_id`` range. A
small sidecar file records the starting token offset of each part.
"""

import json
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from riskloom.llm.batches import (
    RaggedArray,
    limit_batch_size,
    lengths_to_offsets,
    broadcast_lazy,
)
from riskloom.llm.corpus import select_texts
from riskloom.llm.tokens.pretrained import broadcast_encoder
from riskloom.llm.tokens.simple8b import WORD_DTYPE, EncodedIds
from riskloom.sources.files import HadoopFileSystem
from riskloom.sources.versions import latest_version, publish

SEGMENT_SCHEMA = pa.schema(
    {
        "part": pa.int32(),
        "start_in_part": pa.int64(),
        "n_ids": pa.int64(),
        "min_doc_id": pa.int64(),
        "max_doc_id": pa.int64(),
        "doc_ids": pa.list_(pa.int64()),
        "doc_lengths": pa.list_(pa.int32()),
        "main_words": pa.binary(),
        "main_offsets": pa.list_(pa.int32()),
        "escapes_words": pa.binary(),
        "escapes_offsets": pa.list_(pa.int32()),
    }
)
PART_OFFSETS_FILE = "_PART_STARTS.json"

# Rows are megabytes wide, so Parquet must check the page size after every row.
_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": False,
    "parquet.page.size.row.check.min": 1,
}


def write_token_files(
    docs: DataFrame, path: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenize each text in full, append ``end_id``, and publish the result as a new corpus version at ``path``.

    Null or empty text is written as just ``end_id``. Rows with a duplicate ``doc_id`` are all written, ordered by
    text hash; rows with a null ``doc_id`` come last.
    """
    spark = docs.sparkSession
    get_encoder = broadcast_encoder(spark, tokenizer_path)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        token_offset = 0
        for batch in limit_batch_size(batches):
            ids = get_encoder().encode(batch["text"]).ending_with(end_id)
            yield _encode_segment(
                TaskContext.get().partitionId(), token_offset, batch["doc_id"], ids
            )
            token_offset += len(ids.values)

    # Salt with the source partition id so duplicate rows don't skew one range partition; their order is irrelevant.
    keyed = select_texts(docs).selectExpr(
        "*", "xxhash64(text) AS text_hash", "spark_partition_id() AS origin"
    )
    ordered = keyed.orderBy(keyed["doc_id"].asc_nulls_last(), "text_hash", "origin")
    segments = ordered.mapInArrow(encode_segments, from_arrow_schema(SEGMENT_SCHEMA))

    def write_version(folder: str) -> None:
        segments.write.options(**_WRITE_OPTIONS).parquet(folder)
        part_sizes = dict(
            spark.read.schema(segments.schema)
            .parquet(folder)
            .groupBy("part")
            .sum("n_ids")
            .collect()
        )
        part_offsets = [
            0,
            *accumulate(
                part_sizes.get(part, 0) for part in range(max(part_sizes, default=0))
            ),
        ]
        HadoopFileSystem(spark).create_text(
            f"{folder}/{PART_OFFSETS_FILE}", json.dumps(part_offsets)
        )

    publish(spark, path, write_version, {"end_id": end_id})


def read_token_files(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Return each stored document's ``doc_id``, token ``ids``, ``n_tokens`` and global token offset ``start``.

    ``doc_ids`` is an optional inclusive ``(first, last)`` range; only blocks containing those documents are decoded.
    """
    version = latest_version(spark, path)
    if version is None:
        raise FileNotFoundError(f"There are no finished token files at {path}.")
    get_part_offsets = broadcast_lazy(
        spark,
        json.loads,
        HadoopFileSystem(spark).read_text(f"{version.folder}/{PART_OFFSETS_FILE}"),
    )
    segments = spark.read.schema(from_arrow_schema(SEGMENT_SCHEMA)).parquet(
        version.folder
    )
    if doc_ids:
        segments = segments.where(
            f"max_doc_id >= {doc_ids[0]} AND min_doc_id <= {doc_ids[1]}"
        )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment in batch.to_struct_array():
                yield _decode_segment(
                    segment, get_part_offsets()[segment["part"].as_py()], doc_ids
                )

    return segments.mapInArrow(
        decode_segments, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def _encode_segment(
    part: int, start_in_part: int, doc_ids: pa.Array, ids: RaggedArray
) -> pa.RecordBatch:
    row = {"part": part, "start_in_part": start_in_part, "n_ids": len(ids.values)}
    row |= {
        f"{bound}_doc_id": doc_id
        for bound, doc_id in pc.min_max(doc_ids).as_py().items()
    }
    row |= {"doc_ids": doc_ids.to_pylist(), "doc_lengths": ids.lengths.tolist()}
    for name, stream in EncodedIds.encode(ids.values)._asdict().items():
        row |= {
            f"{name}_words": stream.values.tobytes(),
            f"{name}_offsets": stream.offsets.tolist(),
        }
    return pa.RecordBatch.from_pylist([row], SEGMENT_SCHEMA)


def _decode_segment(
    segment: pa.StructScalar, part_offset: int, doc_id_range: tuple[int, int] | None
) -> pa.RecordBatch:
    def read_stream(name: str) -> RaggedArray:
        words = np.frombuffer(segment[f"{name}_words"].as_buffer(), WORD_DTYPE)
        return RaggedArray(words, segment[f"{name}_offsets"].values.to_numpy())

    doc_ids = segment["doc_ids"].values
    start, end = 0, len(doc_ids)
    if doc_id_range:
        non_null_ids = doc_ids.drop_null().to_numpy()
        start = np.searchsorted(non_null_ids, doc_id_range[0])
        end = np.searchsorted(non_null_ids, doc_id_range[1], "right")
    offsets = lengths_to_offsets(segment["doc_lengths"].values.to_numpy())[
        start : end + 1
    ]
    ids = RaggedArray(
        EncodedIds(*map(read_stream, EncodedIds._fields)).decode(
            offsets[0], offsets[-1]
        ),
        offsets - offsets[0],
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids[start:end],
            "start": part_offset + segment["start_in_part"].as_py() + offsets[:-1],
            "n_tokens": ids.lengths,
            "ids": ids.to_binary(),
        }
    )
