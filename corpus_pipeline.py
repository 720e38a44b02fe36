"""Pipeline that turns raw documents into packed training sequences using the ``riskloom.llm`` operators.

Each stage is a function of ``(spark, docs, sf_dir)``. Its output is written to Parquet and read back by the next stage,
so losing an executor recomputes at most part of one stage. Every stage except the last preserves its input columns.
Extra columns pass through unchanged, null ids and languages are accepted, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length

from riskloom.llm.corpus import alias_passthrough_columns
from riskloom.llm.exact_dedup import DigestIndex, drop_exact_duplicates
from riskloom.llm.jaccard import Similarity, drop_near_duplicates
from riskloom.llm.language import LanguageIdentifier
from riskloom.llm.secrets import redact_secrets
from riskloom.llm.tokens.packing import pack_documents
from riskloom.llm.tokens.pretrained import tokenizer_file
from riskloom.runtime import new_scratch_dir, stage
from riskloom.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
NEAR_DUPLICATE_SIMILARITY = Similarity(shingle_words=5, percent=80)
TOKENIZER_FILE = "word_bpe_49k.json"
MAX_SEQUENCE_TOKENS = 2048
EOS_TOKEN_ID = 1


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on the labelled documents and drop documents not mostly in a known language.

    Texts that are null, empty or contain no letters are also dropped. Null labels are allowed, but if every label
    is null there are no languages to identify, so all documents are dropped with a warning.
    """
    return LanguageIdentifier.fit(docs).keep_identified(docs, MIN_LANGUAGE_SCORE)


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, ignoring ASCII case, and keep the row with the largest id.

    Null and empty texts count as duplicates of each other. Identical rows are also deduplicated.
    """
    return drop_exact_duplicates(
        docs, DigestIndex(spark, new_scratch_dir(spark, "digest-index"))
    )


def keep_one_near_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Texts that are null or contain no words never match and are all kept. Identical rows are kept at most once.
    """
    return drop_near_duplicates(docs, NEAR_DUPLICATE_SIMILARITY)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each secret with a placeholder and recompute ``n_chars`` if the column exists.

    No documents are dropped, including duplicates. Null and empty texts are unchanged.
    """
    if "n_chars" not in docs.columns:
        return redact_secrets(docs)
    redacted_df = alias_passthrough_columns(redact_secrets(docs), "text", "n_chars")
    return redacted_df.withColumn("n_chars", length("text").cast("bigint")).toDF(
        *docs.columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token ids, their CRC-32 and its position in a training sequence.

    A null or empty text yields only the EOS token. Duplicate rows are packed once per occurrence.
    """
    chunks_df = pack_documents(
        docs, tokenizer_file(TOKENIZER_FILE), MAX_SEQUENCE_TOKENS, EOS_TOKEN_ID
    )
    return chunks_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", keep_one_copy),
    ("jaccard_dedup", keep_one_near_copy),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all ``STAGES`` to the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, apply_stage in STAGES:
        docs = stage(apply_stage(spark, docs, sf_dir))
    return docs
