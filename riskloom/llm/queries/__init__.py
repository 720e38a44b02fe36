"""Predefined queries that run each corpus operator on the full ``documents`` table with production settings.

As in ``riskloom.queries``, each query is a function of ``(spark, data_dir)``. Where the result can be expressed in
SQL, a ``.sql`` file of the same name sits alongside. Token IDs, spans and texts are reported as digests. Tokenizer
files are loaded from ``TOKENIZER_DIR``.
"""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import Sql, literal
from riskloom.llm.alignment import Alignment
from riskloom.llm.corpus import in_fold
from riskloom.llm.exact_dedup import DigestIndex, deduplicate
from riskloom.llm.jaccard import Similarity, similarity_classes
from riskloom.llm.language import LanguageIdentifier
from riskloom.llm.licenses import FAMILY_NAMES, KNOWN_LICENSES, find_licenses
from riskloom.llm.lm import LanguageModel
from riskloom.llm.quality import assess_quality
from riskloom.llm.secrets import PATTERN_KINDS, find_secrets
from riskloom.llm.sharding import shard_documents
from riskloom.llm.tokens.bpe import decode_documents, encode_documents
from riskloom.llm.tokens.id_files import read_token_files, write_token_files
from riskloom.llm.tokens.packing import pack_documents
from riskloom.llm.tokens.pretrained import tokenizer_file
from riskloom.runtime import new_scratch_dir
from riskloom.sources.tables import read_table

BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a digest of each document's pattern-matched secrets, plus a list of all its secret spans."""

    def format_spans(spans: Sql) -> Sql:
        return f"array_join(transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')"

    count_exprs = (
        f"bigint(size(filter(spans, span -> span.kind = '{kind}'))) AS n_{kind}"
        for kind in PATTERN_KINDS
    )
    pattern_spans = f"filter(spans, span -> span.kind IN ({', '.join(map(literal, PATTERN_KINDS))}))"
    return find_secrets(
        _read_documents(spark, data_dir), whole_matches=True
    ).selectExpr(
        "doc_id",
        *count_exprs,
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of roughly equal byte size, keeping identical texts in the same shard."""
    return shard_documents(_read_documents(spark, data_dir), n_shards=24).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, using a network trained with one third of the documents held out."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(1, n_folds=3)
    identifier = LanguageIdentifier.fit(docs.where(f"NOT {held_out}"))
    return identifier.predict(docs).selectExpr(
        "doc_id", f"{held_out} AS held_out", "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into sequences of at most 2,048 tokens and return the position of each piece."""
    pieces = pack_documents(
        _read_documents(spark, data_dir),
        tokenizer_file(WORD_TOKENIZER_FILE),
        max_tokens=2048,
        end_id=1,
    )
    return pieces.selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using an 85% Jaccard similarity threshold on four-word shingles."""
    return similarity_classes(
        _read_documents(spark, data_dir), Similarity(shingle_words=4, percent=85)
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under unigram and maximum-entropy models, both with a 10% holdout."""
    docs = _read_documents(spark, data_dir)
    held_out = in_fold(0, n_folds=10)
    model = LanguageModel.fit(docs, held_out=held_out)
    train_tokens = f"{model.n_tokens}L AS train_tokens"
    return model.score_corpus().selectExpr(
        "doc_id",
        f"{held_out} AS held_out",
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each document with byte-level BPE and decode it again."""
    tokenizer = tokenizer_file(BYTE_TOKENIZER_FILE)
    return decode_documents(
        encode_documents(_read_documents(spark, data_dir), tokenizer), tokenizer
    ).selectExpr(
        "doc_id",
        "length(ids) div 4 AS n_tokens",
        "sha2(ids, 256) AS ids_sha256",
        "sha2(text, 256) AS decoded_sha256",
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's canonical copy by backfilling the whole table into a new digest index."""
    index = DigestIndex(spark, new_scratch_dir(spark, "digest-index"))
    return deduplicate(_read_documents(spark, data_dir), index, instalments=2)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and its results for the base rules and the language/source outlier check."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *count_cols, "base_failed", "kept", "distance"
    )


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to token ID files and read them back."""
    path = new_scratch_dir(spark, "token-files")
    write_token_files(
        _read_documents(spark, data_dir),
        path,
        tokenizer_file(BYTE_TOKENIZER_FILE),
        end_id=2,
    )
    return read_token_files(spark, path).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the positions of each document's license family mentions, all matched labels and the top similarity."""

    def format_labels(matches: Sql) -> Sql:
        return f"array_join(sort_array(array_distinct({matches}.label)), ',')"

    license_matches = find_licenses(_read_documents(spark, data_dir), KNOWN_LICENSES)
    family_indices = ", ".join(
        str(KNOWN_LICENSES.index(template)) for template in FAMILY_NAMES
    )
    return license_matches.selectExpr(
        "*", f"filter(matches, match -> match.template IN ({family_indices})) AS base"
    ).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        f"{format_labels('base')} AS base_labels",
        f"{format_labels('matches')} AS labels",
        "coalesce(array_max(matches.similarity), 0D) AS score",
    )


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and score the links by their corpus frequency."""
    alignment = Alignment.of(
        _read_documents(spark, data_dir),
        *map(tokenizer_file, (BYTE_TOKENIZER_FILE, SENTENCEPIECE_MODEL_FILE)),
    )
    count_cols = ("n_a", "n_b", "n_groups", "n_links")
    groups = alignment.groups().selectExpr(
        "text_key", *count_cols, "IF(n_a = 0, '', sha2(groups, 256)) AS groups_sha256"
    )
    metrics = groups.join(alignment.agreement(alignment.pair_counts()), "text_key")
    return alignment.by_document(metrics).select(
        "doc_id", *count_cols, "n_best", "count_sum", "groups_sha256"
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")
