"""Per-document word, symbol and repetition counts, computed with row-level expressions."""

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, literal
from riskloom.llm.corpus import WORD_PATTERN, select_texts
from riskloom.llm.expressions import let

SYMBOL_PATTERN = "[#*$%&|<>]"
UPPERCASE_PATTERN = r"\p{Lu}"


def compute_text_statistics(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return ``doc_id``, ``extra_cols`` and the following counts for each row, all 0 for null or empty text.

    ``n_words`` and ``word_chars``: words delimited by ASCII whitespace, and their total length in code points.
    ``n_symbols`` and ``n_capitals``: characters matching ``SYMBOL_PATTERN``, and uppercase letters in any script.
    ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    ``n_repeat_words``: words covered by a word trigram that occurs more than once, including its first occurrence.
    """
    word_pattern = literal(WORD_PATTERN)
    passthrough_cols = ["doc_id", *map(ident, extra_cols)]
    tokenized = select_texts(docs, *extra_cols).selectExpr(
        "*",
        f"regexp_extract_all(text, {word_pattern}, 0) AS words",
        f"filter(split(text, chr(10)), line -> line RLIKE {word_pattern}) AS lines",
    )
    count_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(concat_ws('', words))",
        "n_symbols": f"regexp_count(text, {literal(SYMBOL_PATTERN)})",
        "n_capitals": f"regexp_count(text, {literal(UPPERCASE_PATTERN)})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": f"IF(size(words) > 3, {_count_repeated_words()}, 0)",
    }
    return tokenized.selectExpr(
        *passthrough_cols,
        *(f"bigint({expr}) AS {name}" for name, expr in count_exprs.items()),
    )


def _count_repeated_words() -> Sql:
    """Count words in repeated trigrams. Sorting integers is far cheaper, so only hash matches are compared as text."""
    packed_key = (
        "shiftleft(bigint(hash(words[at], words[at + 1], words[at + 2])), 32) + at"
    )
    same_hash = " OR ".join(
        f"shiftright(key ^ get(keys, place + {offset}), 32) = 0" for offset in (-1, 1)
    )
    start = "int(key & 4294967295)"
    trigram = f"named_struct('phrase', concat_ws(' ', slice(words, {start} + 1, 3)), 'start', {start})"
    same_phrase = " OR ".join(
        f"one.phrase = get(suspects, place + {offset}).phrase" for offset in (-1, 1)
    )
    repeated = f"filter(suspects, (one, place) -> {same_phrase})"
    return let(
        f"size(array_distinct(flatten(transform({repeated}, one -> array(one.start, one.start + 1, one.start + 2)))))",
        keys=f"sort_array(transform(sequence(0, size(words) - 3), at -> {packed_key}))",
        suspects=f"sort_array(transform(filter(keys, (key, place) -> {same_hash}), key -> {trigram}))",
    )
