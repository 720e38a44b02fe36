"""Encode text to token ids with a pretrained tokenizer file, using the ``tokenizers`` library."""

import os
from array import array
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from riskloom.llm.batches import RaggedArray, broadcast_lazy
from riskloom.llm.tokens.chunks import TOKEN_ID_DTYPE, ChunkEncoder

# The library's Encoding objects are large; small batches let their memory be reused while it is still in CPU cache.
_CHUNKS_PER_BATCH = 16
# If chunking changes how this text is encoded, the tokenizer is context-dependent and is given whole texts instead.
_PROBE_TEXT = "It's a  test,\n\nof 12 345\twords. \n Één  more of the\r\nsame-old 'way'.Really?! f(x)=a_b/c;"


def tokenizer_file(name: str) -> str:
    """Return the path to ``name`` in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    return str(Path(os.environ["TOKENIZER_DIR"]) / name)


def broadcast_encoder(spark: SparkSession, path: str) -> Callable[[], ChunkEncoder]:
    """Broadcast a driver-local ``tokenizer.json`` and return a function that tasks call to get its encoder.

    The file does not need to exist on the executors. Special tokens are not added, but any that appear in the text
    are encoded to their ids. There is no truncation or padding.
    """
    return broadcast_lazy(spark, load_encoder, Path(path).read_text(encoding="utf-8"))


def load_encoder(definition: str) -> ChunkEncoder:
    # Disable tokenizer parallelism, since each Spark task has a single core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_chunks(chunks: list[str]) -> RaggedArray:
        ids, offsets = array("I"), [0]
        for start in range(0, len(chunks), _CHUNKS_PER_BATCH):
            batch = chunks[start : start + _CHUNKS_PER_BATCH]
            for encoding in tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            ):
                ids.fromlist(encoding.ids)
                offsets.append(len(ids))
        return RaggedArray(np.array(ids, TOKEN_ID_DTYPE), np.array(offsets))

    added_tokens = tokenizer.get_added_tokens_decoder().values()
    encoder = ChunkEncoder(encode_chunks, [token.content for token in added_tokens])
    has_whitespace_tokens = any(
        token.lstrip or token.rstrip or any(map(str.isspace, token.content))
        for token in added_tokens
    )
    if has_whitespace_tokens or not np.array_equal(
        encoder.encode(pa.array([_PROBE_TEXT])).values,
        encode_chunks([_PROBE_TEXT]).values,
    ):
        return ChunkEncoder(encode_chunks, [], cut=False)
    return encoder
