"""Grouped ROC AUC, computed exactly or with a cheaper approximation that has a guaranteed error bound.

Both methods return ``(*by, n_rows, n_positives, auc)``. Rows with a missing score or label are excluded, ties
count as 0.5, and ``auc`` is null for a group that does not contain both classes.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskloom.functions.rowwise import ratio
from riskloom.functions.sql import Sql, ident, literal, sum_preceding
from riskloom.operators.columns import aggregate, select_columns, with_columns
from riskloom.operators.joins import LookupTable

HISTOGRAM_BINS = 16_384
RANGE_ROWS = 2**19
MAX_RANGES = 1024
_SAMPLES_PER_RANGE = 128

# Maps a batch to one (scores, 0/1 labels) pair per model, covering the rows that the model is evaluated on.
BatchScores = Callable[[pa.RecordBatch], Iterable[tuple[np.ndarray, np.ndarray]]]

_SCORE_RUN_FIELDS = {
    "model": "bigint",
    "range_no": "bigint",
    "label": "bigint",
    "scores": "binary",
    "counts": "binary",
}
_RANGE_SCHEMA = (
    "model bigint, _score bigint, positives bigint, negatives bigint, wins double"
)

_CLASS_COUNTS = {
    "positives": "count_if(_label = 1)",
    "negatives": "count_if(_label = 0)",
}
_TOTAL_PAIRS_EXPR = "double(sum(positives)) * sum(negatives)"


def exact_auc(df: DataFrame, by: Sequence[str], score: Sql, label: str) -> DataFrame:
    """Compute the exact AUC of each group by counting concordant pairs.

    Rows are aggregated by score and then range-partitioned. Pairs are counted within each partition, and
    cross-partition pairs are derived from the partition totals, so no single task has to rank a whole group.
    """
    score_counts_df = aggregate(
        _select_valid_scores(df, by, score, label), [*by, "_score"], _CLASS_COUNTS
    )
    partitioned_df = score_counts_df.repartitionByRange(
        *map(ident, by), "_score"
    ).selectExpr(
        "*", "spark_partition_id() AS _range", "0.5D * positives * negatives AS wins"
    )
    range_counts_df = _merge_partial_counts(partitioned_df, [*by, "_range"])
    return _auc_from_counts(_merge_partial_counts(range_counts_df, by), by)


def overall_auc(df: DataFrame, score: Sql, label: str) -> float | None:
    """Compute the exact AUC of the whole DataFrame."""
    results = exact_auc(
        with_columns(df, {"_all": "true"}), ["_all"], score, label
    ).collect()
    return results[0]["auc"] if results else None


def exact_auc_by_model(
    rows: DataFrame, n_rows: int, scores: BatchScores
) -> dict[int, float | None]:
    """Compute the exact AUC by model index, for hundreds of models that score the same rows in NumPy.

    A batch's distinct scores are shuffled as one array per model, range and class rather than one row each. Range
    boundaries are sampled and affect only partitioning: each range holds about ``RANGE_ROWS`` of the ``n_rows``.
    """
    boundaries = _sample_range_boundaries(rows, n_rows, scores)

    def iter_score_runs(batch: pa.RecordBatch) -> Iterator[tuple]:
        for model_idx, (values, labels) in enumerate(scores(batch)):
            for label in (0, 1):
                distinct, counts = np.unique(
                    values[(labels == label) & ~np.isnan(values)], return_counts=True
                )
                distinct = distinct.astype(float)
                counts = counts.astype(np.int32)
                offsets = [
                    0,
                    *np.searchsorted(distinct, boundaries.get(model_idx, ())),
                    len(distinct),
                ]
                for range_no, (start, end) in enumerate(pairwise(offsets)):
                    if start < end:
                        yield model_idx, range_no, label, distinct[
                            start:end
                        ].tobytes(), counts[start:end].tobytes()

    def pack_score_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if runs := list(iter_score_runs(batch)):
                yield pa.record_batch(
                    list(map(pa.array, zip(*runs, strict=True))),
                    names=list(_SCORE_RUN_FIELDS),
                )

    runs_df = rows.mapInArrow(
        pack_score_runs, ", ".join(map(" ".join, _SCORE_RUN_FIELDS.items()))
    )
    range_counts_df = runs_df.groupBy("model", "range_no").applyInArrow(
        _count_pairs, _RANGE_SCHEMA
    )
    return dict(
        _auc_from_counts(_merge_partial_counts(range_counts_df, ["model"]), ["model"])
        .select("model", "auc")
        .collect()
    )


def approximate_auc(
    df: DataFrame, by: Sequence[str], score: Sql, label: str, tolerance: float = 0.001
) -> DataFrame:
    """Estimate the AUC of probabilities from a histogram, in one scan that shuffles only bin counts.

    Only pairs of unequal scores within the same bin can be miscounted, which bounds the error. Groups whose
    scores are so concentrated that the bound exceeds ``tolerance`` fall back to the exact computation.
    """
    valid_df = _select_valid_scores(df, by, score, label)
    binned_df = with_columns(
        valid_df, {"_bin": f"floor(least(greatest(_score, 0), 1) * {HISTOGRAM_BINS})"}
    )
    score_aggs = {"_score": "min(_score)", "mixed": "min(_score) < max(_score)"}
    histogram_df = with_columns(
        aggregate(binned_df, [*by, "_bin"], _CLASS_COUNTS | score_aggs),
        {"wins": "0.5D * positives * negatives"},
    )
    error_bound = ratio("sum(IF(mixed, wins, 0))", _TOTAL_PAIRS_EXPR)
    groups = LookupTable.of(
        _merge_partial_counts(
            histogram_df,
            by,
            doubtful=f"coalesce({error_bound} > {literal(tolerance)}, false)",
        )
    )
    estimates_df = _auc_from_counts(groups.table.where("NOT doubtful"), by)
    fallback_groups = groups.view(
        lambda table: select_columns(table.where("doubtful"), by)
    )
    if fallback_groups.table.isEmpty():
        return estimates_df
    return estimates_df.unionByName(
        exact_auc(fallback_groups.attach(valid_df, by, "inner"), by, "_score", "_label")
    )


def auc_by_fold(
    df: DataFrame, by: Sequence[str], fold: str, score: Sql, label: str
) -> DataFrame:
    """Compute the exact per-fold, pooled and mean AUC, identified by the ``auc_kind`` column.

    The ``pooled`` and ``mean`` rows have fold 0.
    """
    kinds_expr = f"array(struct('fold' AS auc_kind, {ident(fold)} AS fold), struct('pooled' AS auc_kind, 0 AS fold))"
    scores_df = df.selectExpr(
        *map(ident, by), f"inline({kinds_expr})", f"{score} AS score", ident(label)
    )
    auc_df = exact_auc(scores_df, [*by, "auc_kind", "fold"], "score", label)
    # Duplicate each fold's result to compute the mean, so that the ranking runs only once.
    exploded_df = auc_df.selectExpr(
        "*",
        "explode(IF(auc_kind = 'fold', array('fold', 'mean'), array('pooled'))) AS _kind",
    )
    exploded_df = with_columns(
        exploded_df, {"auc_kind": "_kind", "fold": "IF(_kind = 'fold', fold, 0)"}
    )
    aggs = {
        "n_rows": "sum(n_rows)",
        "n_positives": "sum(n_positives)",
        "auc": "avg(auc)",
    }
    return aggregate(exploded_df, [*by, "auc_kind", "fold"], aggs)


def _select_valid_scores(
    df: DataFrame, by: Sequence[str], score: Sql, label: str
) -> DataFrame:
    scores_df = df.selectExpr(
        *map(ident, by), f"double({score}) AS _score", f"{ident(label)} AS _label"
    )
    return scores_df.where(
        "_score IS NOT NULL AND NOT isnan(_score) AND _label IS NOT NULL"
    )


def _sample_range_boundaries(
    rows: DataFrame, n_rows: int, scores: BatchScores
) -> dict[int, np.ndarray]:
    n_ranges = min(-(-n_rows // RANGE_ROWS), MAX_RANGES)
    if n_ranges < 2:
        return {}
    sample = (
        rows.sample(min(1.0, n_ranges * _SAMPLES_PER_RANGE / n_rows), seed=0)
        .toArrow()
        .combine_chunks()
    )
    return {
        model_idx: np.sort(values)[np.arange(1, n_ranges) * len(values) // n_ranges]
        for batch in sample.to_batches()
        for model_idx, (values, _) in enumerate(scores(batch))
        if len(values)
    }


def _count_pairs(key: tuple, runs: pa.Table) -> pa.Table:
    """Count one range's pairs for ``_merge_partial_counts``. The range index replaces the minimum score as sort key."""

    def unpack_class_scores(label: int) -> tuple[np.ndarray, np.ndarray]:
        class_runs = runs.filter(runs["label"].to_numpy() == label)
        scores, counts = (
            b"".join(class_runs[name].to_pylist()) for name in ("scores", "counts")
        )
        return np.frombuffer(scores), np.frombuffer(counts, np.int32)

    (neg_scores, neg_counts), (pos_scores, pos_counts) = unpack_class_scores(
        0
    ), unpack_class_scores(1)
    order = np.argsort(pos_scores)
    pos_cumsum = np.append(0, np.cumsum(pos_counts[order]))
    n_below, n_at_or_below = (
        pos_cumsum[np.searchsorted(pos_scores[order], neg_scores, side)]
        for side in ("left", "right")
    )
    partial_counts = {
        "model": key[0].as_py(),
        "_score": key[1].as_py(),
        "positives": pos_cumsum[-1],
    }
    partial_counts |= {
        "negatives": neg_counts.sum(),
        "wins": neg_counts @ (pos_cumsum[-1] - (n_below + n_at_or_below) / 2),
    }
    return pa.Table.from_pylist([partial_counts])


def _merge_partial_counts(
    partial_counts_df: DataFrame, by: Sequence[str], **extra: Sql
) -> DataFrame:
    """Merge the counts of disjoint score ranges. Each positive also outranks every negative in a lower range."""
    cumulative_df = with_columns(
        partial_counts_df,
        {"_lower_negatives": sum_preceding("negatives", by, "_score")},
    )
    aggs = {
        "_score": "min(_score)",
        "positives": "sum(positives)",
        "negatives": "sum(negatives)",
        "wins": "sum(wins + double(positives) * _lower_negatives)",
    }
    return aggregate(cumulative_df, by, aggs | extra)


def _auc_from_counts(groups: DataFrame, by: Sequence[str]) -> DataFrame:
    return groups.selectExpr(
        *map(ident, by),
        "positives + negatives AS n_rows",
        "positives AS n_positives",
        f"{ratio('wins', 'double(positives) * negatives')} AS auc",
    )
