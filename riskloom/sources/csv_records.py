"""Splittable reader for CSV files with line breaks inside quoted fields.

Spark's ``multiLine`` mode reads each file in a single task, because a split cannot tell whether it starts inside
quotes. However, a line break is inside quotes if and only if an odd number of quotes precedes it, counting escaped
(doubled) ones. Each split therefore computes its record starts for both parities, and a prefix scan over the per-split
totals determines which applies. Only the lines of multiline records are shuffled to be concatenated.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import literal, sum_preceding, over_clause
from riskloom.operators.columns import aggregate, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.runtime import stage
from riskloom.sources.csv_lines import SPLIT_COLUMNS, name_among

MAX_RECORD_BYTES = 2**28

_SPLIT_KEYS = ("file_path", "split_start")
_ANNOTATED_LINES_SCHEMA = (
    "file_path string, split_start bigint, line_text string, "
    "place bigint, quotes bigint, start_if_even bigint, start_if_odd bigint"
)


def read_records(spark: SparkSession, path: str, line_sep: str = "\n") -> DataFrame:
    """Read the files at ``path`` into one row per CSV record, in the format that ``parse_lines`` expects.

    ``line_text`` holds a complete record, spanning ``line_no`` to ``last_line`` of the file at ``file_path``. Quotes
    may appear only in and around quoted fields. An unclosed quote extends its record to the end of the file, and the
    read fails if a multiline record exceeds ``MAX_RECORD_BYTES``.
    """
    raw_df = spark.read.text(path, lineSep=line_sep).selectExpr(
        *SPLIT_COLUMNS, "value AS line_text"
    )
    quote_counts_df = with_columns(
        raw_df,
        {
            "quotes": """octet_length(line_text) - octet_length(replace(line_text, '"', ''))"""
        },
    )
    annotated_df = stage(
        quote_counts_df.mapInArrow(_annotate_lines, _ANNOTATED_LINES_SCHEMA)
    )
    split_offsets = LookupTable.of(_compute_split_offsets(annotated_df))
    local_start_expr = "nullif(IF(opens_inside, start_if_odd, start_if_even), 0)"
    lines_df = split_offsets.attach(annotated_df, _SPLIT_KEYS).selectExpr(
        "file_path",
        f"coalesce(lines_before + {local_start_expr}, open_record) AS line_no",
        "lines_before + place AS last_line",
        "line_text",
        f"{local_start_expr} <=> place AND (quotes % 2 = 1) = opens_inside AS is_whole",
    )
    fragments_df = lines_df.where("NOT is_whole")
    record_keys = ["file_path", "line_no"]
    sizes_df = aggregate(
        fragments_df, record_keys, {"n_bytes": "sum(octet_length(line_text) + 1)"}
    )
    if oversized := sizes_df.where(f"n_bytes > {MAX_RECORD_BYTES}").first():
        raise ValueError(
            f"The quote in line {oversized['line_no']} of {oversized['file_path']} seems never to be closed."
        )
    concat_expr = f"array_join(sort_array(collect_list(struct(last_line, line_text))).line_text, {literal(line_sep)})"
    multiline_df = aggregate(
        fragments_df,
        record_keys,
        {"line_text": concat_expr, "last_line": "max(last_line)"},
    )
    records_df = lines_df.where("is_whole").drop("is_whole").unionByName(multiline_df)
    return with_columns(records_df, {"file_name": name_among(split_offsets.table)})


def _annotate_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each line's 1-based position (``place``) and cumulative quote count (``quotes``) within its split.

    ``start_if_even`` and ``start_if_odd`` hold the position of the latest line that starts a record, assuming an even
    or odd number of quotes precedes the split. They are 0 while a record from an earlier split is still open.
    """
    split_key, carry = None, []
    for batch in batches:
        keys = np.stack(
            [
                batch["file_path"].dictionary_encode().indices.to_numpy(),
                batch["split_start"].to_numpy(),
            ]
        )
        for start, end in pairwise(
            [
                *np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0)).tolist(),
                len(batch),
            ]
        ):
            lines = batch[start:end]
            if split_key != (
                split_key := [lines[name][0].as_py() for name in _SPLIT_KEYS]
            ):
                carry = [0, 0, 0, 0]
            line_quotes = lines["quotes"].to_numpy().astype(np.int64)
            positions, cum_quotes = (
                carry[0] + np.arange(1, len(lines) + 1),
                carry[1] + line_quotes.cumsum(),
            )
            starts = (
                np.where(
                    (cum_quotes - line_quotes) % 2 == parity,
                    positions,
                    carry[2 + parity],
                )
                for parity in (0, 1)
            )
            annotations = dict(
                zip(
                    ("start_if_even", "start_if_odd"),
                    map(np.maximum.accumulate, starts),
                    strict=True,
                )
            )
            annotations = {"place": positions, "quotes": cum_quotes} | annotations
            carry = [values[-1] for values in annotations.values()]
            yield pa.record_batch(
                {name: lines[name] for name in (*_SPLIT_KEYS, "line_text")}
                | annotations
            )


def _compute_split_offsets(annotated_df: DataFrame) -> DataFrame:
    """Compute each split's line offset and initial quote state with a prefix scan.

    ``lines_before`` counts the preceding lines in the file, ``opens_inside`` is true if the split starts inside quotes,
    and ``open_record`` is the line number of the last record that started in an earlier split.
    """
    total_exprs = {
        name: f"max({name})"
        for name in ("place", "quotes", "start_if_even", "start_if_odd")
    }
    prefix_exprs = {
        "lines_before": sum_preceding("place", ["file_path"], "split_start"),
        "opens_inside": f"{sum_preceding('quotes', ['file_path'], 'split_start')} % 2 = 1",
    }
    last_start_expr = (
        "lines_before + nullif(IF(opens_inside, start_if_odd, start_if_even), 0)"
    )
    preceding_window = over_clause(
        ["file_path"], "split_start", "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    offsets_df = with_columns(
        aggregate(annotated_df, _SPLIT_KEYS, total_exprs), prefix_exprs
    )
    return offsets_df.selectExpr(
        *_SPLIT_KEYS,
        *prefix_exprs,
        f"max({last_start_expr}) {preceding_window} AS open_record",
    )
