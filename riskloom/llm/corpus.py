"""Shared helpers for document tables: column selection, text expressions and row filtering."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, ident, column_list
from riskloom.operators.columns import aggregate
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import deduplicate_by_key

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TEXT_EXPR = "coalesce(string(text), '')"
# Includes a hash of the text to distinguish rows with null or duplicate ids.
ROW_KEY_EXPR = f"concat_ws(':', string(bigint(doc_id)), hex(xxhash64({TEXT_EXPR})))"

_ASCII_UPPERCASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def select_texts(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_cols``, replacing null text with an empty string."""
    return alias_passthrough_columns(docs, "doc_id", "text", *extra_cols).selectExpr(
        "bigint(doc_id) AS doc_id", f"{TEXT_EXPR} AS text", *map(ident, extra_cols)
    )


def alias_passthrough_columns(df: DataFrame, *used_cols: str) -> DataFrame:
    """Give all columns except ``used_cols`` placeholder names to avoid collisions with intermediate columns."""
    names = df.columns
    used_indices = {names.index(name) for name in used_cols}
    return df.toDF(
        *(
            name if index in used_indices else f"_aside_{index}"
            for index, name in enumerate(names)
        )
    )


def transform_preserving_columns(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``transform`` to filter rows or rewrite their text, and return exactly the columns of ``docs``."""
    aliased = alias_passthrough_columns(docs, "doc_id", "text")
    return transform(aliased).select(aliased.columns).toDF(*docs.columns)


def filter_by_row_keys(
    docs: DataFrame, all_keys: DataFrame, retained_keys: DataFrame
) -> DataFrame:
    """Return one full row of ``docs`` for each ``row_key`` in ``retained_keys``.

    ``all_keys`` must contain the ``row_key`` of every row. Only dropped or duplicate keys need processing. If there are
    few enough of them to broadcast, the other rows are not shuffled; otherwise all rows are shuffled once.
    """
    flagged_keys = all_keys.selectExpr("row_key", "false AS stays").union(
        retained_keys.selectExpr("row_key", "true")
    )
    key_stats = aggregate(
        flagged_keys,
        ["row_key"],
        {"n_rows": "count_if(NOT stays)", "kept": "bool_or(stays)"},
    )
    affected_keys = LookupTable.of(
        key_stats.where("n_rows > 1 OR NOT kept").select("row_key", "kept")
    )

    def filter_and_deduplicate(df: DataFrame) -> DataFrame:
        non_text_cols = column_list(name for name in df.columns if name != "text")
        keyed = df.selectExpr(
            "*",
            f"{ROW_KEY_EXPR} AS row_key",
            f"xxhash64(string(struct({non_text_cols}))) AS tie_break",
        )
        if not affected_keys.small:
            dropped_keys = affected_keys.table.where("NOT kept")
            return deduplicate_by_key(keyed, ["row_key"], ["tie_break"]).join(
                dropped_keys, "row_key", "left_anti"
            )
        unaffected_rows = affected_keys.attach(keyed, ["row_key"], "left_anti")
        duplicate_keys = affected_keys.view(lambda table: table.where("kept"))
        if duplicate_keys.table.isEmpty():
            return unaffected_rows
        return unaffected_rows.union(
            deduplicate_by_key(
                duplicate_keys.attach(keyed, ["row_key"], "left_semi"),
                ["row_key"],
                ["tie_break"],
            )
        )

    return transform_preserving_columns(docs, filter_and_deduplicate)


def ascii_lower(text: Sql) -> Sql:
    """Lowercase A-Z in ``text``, leaving all other characters unchanged."""
    slow_path = f"translate({text}, '{_ASCII_UPPERCASE}', '{_ASCII_UPPERCASE.lower()}')"
    return f"IF(octet_length({text}) = length({text}) AND is_valid_utf8({text}), lower({text}), {slow_path})"


def in_fold(fold: int, n_folds: int) -> Sql:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, equals ``fold``. False for a null id."""
    return f"(crc32(string(doc_id)) % {n_folds} <=> {fold})"
