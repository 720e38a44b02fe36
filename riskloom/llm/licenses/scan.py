"""Template matching by diagonal voting, implemented entirely in Spark SQL.

1. Each word n-gram of a text is hashed and joined to the template positions with the same hash.
2. Each hit votes for its *diagonal*: the text position minus the template position. An exact copy puts all its votes
   on one diagonal, and each inserted or deleted word shifts the remaining votes to an adjacent one.
3. Nearby diagonals that cover disjoint parts of the template are merged.
4. Spans with enough votes are verified by their word-level edit distance from the template.

Hashes stream through a broadcast join without being materialized. Only hits are shuffled, each with a few words of
context. That is enough to reconstruct the span, so verification never shuffles or looks up the full text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskloom.functions.sql import Sql, over_clause
from riskloom.llm.corpus import ROW_KEY_EXPR, ascii_lower, select_texts
from riskloom.llm.licenses.templates import KNOWN_LICENSES, Template
from riskloom.operators.columns import aggregate, create_local_df, with_columns
from riskloom.runtime import spread

NGRAM_SIZE = 3
# Limit the size of the broadcast tables.
MAX_TEMPLATE_WORDS = 20_000
MAX_TOTAL_TEMPLATE_WORDS = 1_000_000

# Matches runs of ASCII letters, digits and non-ASCII characters.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# For word-level edit distance, each template word is encoded as one character and any other word as a question mark.
_FIRST_CODE_POINT = 0x100
_DOC_TEMPLATE_KEY = ("row_key", "template")
_TEMPLATE_SCHEMA = "template int, label string, wording array<string>, spelling string, k int, max_edits int"
_MATCH_TYPE = (
    "struct<start: int, end: int, template: int, label: string, similarity: double>"
)


def find_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = KNOWN_LICENSES,
    ngram_size: int = NGRAM_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the template ``matches``, sorted by position, for each row.

    Words are runs of letters and digits, compared case-insensitively for ASCII only. Each match has zero-based
    ``start`` and exclusive ``end`` word offsets, the ``template`` index, its ``label``, and a ``similarity`` of one
    minus the edit distance per template word. Templates that allow no edits report every occurrence. Among overlapping
    matches of the other templates, only the most similar are kept, including ties.

    Null or empty texts have no words and no matches. IDs are passed through, duplicate rows are preserved, other
    columns are ignored, and empty input produces empty output.
    """
    texts = spread(select_texts(docs))
    templates_df = _build_template_table(docs.sparkSession, templates, ngram_size)
    ngram_sizes = sorted(
        {min(len(_tokenize_template(template)), ngram_size) for template in templates}
    )
    spans = _merge_diagonals(
        _collect_diagonal_hits(texts, templates_df, ngram_sizes), templates_df
    )
    matches = _keep_best_matches(
        _verify_spans(spans, templates_df, reach=max(ngram_sizes))
    )
    matches_expr = (
        "sort_array(collect_list(struct(start, end, template, label, similarity)))"
    )
    word_counts = texts.selectExpr(
        "doc_id",
        f"{ROW_KEY_EXPR} AS row_key",
        f"bigint(regexp_count(text, r'{_WORD_PATTERN}')) AS n_words",
    )
    return word_counts.join(
        aggregate(matches, ["row_key"], {"matches": matches_expr}), "row_key", "left"
    ).selectExpr(
        "doc_id",
        "n_words",
        f"coalesce(matches, CAST(array() AS array<{_MATCH_TYPE}>)) AS matches",
    )


def _tokenize_template(template: Template) -> list[str]:
    return re.findall(_WORD_PATTERN, template.text.encode().lower().decode())


def _build_template_table(
    spark: SparkSession, templates: Sequence[Template], ngram_size: int
) -> DataFrame:
    rows = []
    for template_id, template in enumerate(templates):
        words = _tokenize_template(template)
        if not 0 < len(words) <= MAX_TEMPLATE_WORDS:
            raise ValueError(
                f"The template for {template.label} must have 1 to {MAX_TEMPLATE_WORDS} words."
            )
        word_to_char = {
            word: chr(_FIRST_CODE_POINT + position)
            for position, word in enumerate(words)
        }
        encoded = "".join(map(word_to_char.get, words))
        max_edits = len(words) * template.percent_edits // 100
        rows.append(
            (
                template_id,
                template.label,
                words,
                encoded,
                min(len(words), ngram_size),
                max_edits,
            )
        )
    if not 0 < sum(len(row[2]) for row in rows) <= MAX_TOTAL_TEMPLATE_WORDS:
        raise ValueError(
            f"The templates must have 1 to {MAX_TOTAL_TEMPLATE_WORDS} words in all."
        )
    return create_local_df(spark, rows, _TEMPLATE_SCHEMA)


def _ngram_hash(words: Sql, size: int) -> Sql:
    """Build a SQL expression that hashes the ``size`` words starting at index ``place``."""
    return f"xxhash64({size}, {', '.join(f'get({words}, place + {offset})' for offset in range(size))})"


def _collect_diagonal_hits(
    texts: DataFrame, templates_df: DataFrame, ngram_sizes: Sequence[int]
) -> DataFrame:
    """Collect the distinct ``hits`` on each diagonal. Their count is bounded by the template's word count."""
    hash_cases = " ".join(
        f"WHEN {size} THEN {_ngram_hash('wording', size)}" for size in ngram_sizes
    )
    template_positions = templates_df.selectExpr(
        "*", "explode(sequence(0, size(wording) - k)) AS place"
    )
    ngram_index = template_positions.selectExpr(
        "template", "place AS template_place", f"CASE k {hash_cases} END AS gram"
    )

    tokenize_expr = f"regexp_extract_all({ascii_lower('text')}, r'{_WORD_PATTERN}', 0)"
    tokenized = texts.selectExpr(
        f"{ROW_KEY_EXPR} AS row_key", f"{tokenize_expr} AS words"
    )
    # explode_outer prevents Catalyst from evaluating each array a second time just to check that it is non-empty.
    ngrams = tokenized.selectExpr(
        "*", "explode_outer(sequence(0, size(words))) AS place"
    ).selectExpr(
        "*",
        f"explode_outer(array({', '.join(_ngram_hash('words', size) for size in ngram_sizes)})) AS gram",
    )
    reach = max(ngram_sizes)
    hits = ngrams.join(broadcast(ngram_index), "gram").selectExpr(
        *_DOC_TEMPLATE_KEY,
        "place - template_place AS diagonal",
        "place",
        f"slice(words, greatest(place - {reach}, 0) + 1, least(place, {reach}) + {2 * reach}) AS context",
    )
    return aggregate(
        hits,
        [*_DOC_TEMPLATE_KEY, "diagonal"],
        {"hits": "collect_set(struct(place, diagonal, context))"},
    )


def _merge_diagonals(diagonal_hits: DataFrame, templates_df: DataFrame) -> DataFrame:
    """Merge consecutive diagonals that are at most ``max_edits`` apart and share no template position."""
    window = over_clause(_DOC_TEMPLATE_KEY, "diagonal")
    diagonals = diagonal_hits.repartition("row_key").join(
        broadcast(templates_df.select("template", "max_edits")), "template"
    )
    with_coverage = with_columns(
        diagonals, {"covered": "transform(hits, hit -> hit.place - diagonal)"}
    )
    is_near = f"diagonal - lag(diagonal) {window} <= max_edits"
    continues_span = f"{is_near} AND NOT arrays_overlap(covered, lag(covered) {window})"
    flagged = with_columns(with_coverage, {"is_new": f"({continues_span}) IS NOT TRUE"})
    with_span_id = with_columns(flagged, {"span": f"count_if(is_new) {window}"})
    return aggregate(
        with_span_id,
        [*_DOC_TEMPLATE_KEY, "span"],
        {"hits": "sort_array(flatten(collect_list(hits)))"},
    )


def _verify_spans(spans: DataFrame, templates_df: DataFrame, reach: int) -> DataFrame:
    """Keep spans within the allowed edit distance. Words beyond ``reach`` of every hit count as substitutions."""
    # Prefilter on hit count: one edit breaks at most k of the template's k-grams.
    candidates = spans.join(broadcast(templates_df), "template").where(
        "size(hits) >= size(wording) - k + 1 - k * max_edits"
    )
    first_hit = "hits[0]"
    last_hit = "element_at(hits, -1)"
    encoded_word = "substr('?' || spelling, int(array_position(wording, word)) + 1, 1)"
    padded_prefix = (
        f"rpad(spelled, greatest(hit.place, {reach}) - {first_hit}.diagonal, '?')"
    )
    with_context = f"{padded_prefix} || concat_ws('', transform(hit.context, word -> {encoded_word}))"
    encoded_span = f"aggregate(hits, '', (spelled, hit) -> {with_context})"
    aligned_span = f"substr({encoded_span}, {reach + 1}, {last_hit}.diagonal + size(wording) - {first_hit}.diagonal)"
    with_distance = with_columns(
        candidates, {"edits": f"levenshtein({aligned_span}, spelling)"}
    )
    return with_distance.where("edits <= max_edits").selectExpr(
        *_DOC_TEMPLATE_KEY,
        "label",
        "max_edits = 0 AS is_exact",
        f"{first_hit}.place AS start",
        f"{last_hit}.place + k AS end",
        "1 - edits / size(wording) AS similarity",
    )


def _keep_best_matches(matches: DataFrame) -> DataFrame:
    """Keep all exact matches and the most similar of each group of overlapping fuzzy matches.

    Notices of related licenses differ by only a word or two, so one passage can match several templates.
    """
    partition_cols = ("row_key", "is_exact")
    order_by = "start, end, template"
    preceding_window = over_clause(
        partition_cols, order_by, "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    flagged = with_columns(
        matches, {"is_new": f"(start < max(end) {preceding_window}) IS NOT TRUE"}
    )
    with_passage_id = with_columns(
        flagged,
        {"passage": f"count_if(is_new) {over_clause(partition_cols, order_by)}"},
    )
    with_best = with_columns(
        with_passage_id,
        {"best": f"max(similarity) {over_clause([*partition_cols, 'passage'])}"},
    )
    return with_best.where("is_exact OR similarity = best")
