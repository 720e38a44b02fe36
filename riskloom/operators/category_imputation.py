"""Random forest imputation for categorical columns of any cardinality.

A depth-limited forest cannot separate hundreds of classes, so it ranks *candidate* levels instead. A cell's *context*
is the value of one other column, or the values of all other columns combined. One forest per column predicts how
likely a candidate is to be the true level from its relative frequency in each context, the context sizes and the
level's overall frequency. Training uses leave-one-out counts, so a row is excluded from its own statistics.

Cells are never cross-joined with all levels. An inverted index lists each context's frequent levels, which become the
cell's explicit candidates. To the forest, the remaining levels differ only in overall frequency, which is bucketed into
log2 *tiers*. Each tier is therefore represented by one weighted row, which resolves to the tier's most frequent level
if it ranks first. Its score applies to a single level, so a long tail of rare levels cannot outweigh a common one.
"""

from collections.abc import Sequence

from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame

from riskloom.functions.sql import Sql, typed_array, ident, literal
from riskloom.models.examples import (
    FEATURES_COL,
    checkpoint_for_training,
    with_feature_vector,
)
from riskloom.operators.columns import aggregate, union_by_name, with_columns
from riskloom.operators.forest_imputation import ForestImputation
from riskloom.operators.imputation import column_modes, fill_nulls
from riskloom.operators.joins import LookupTable
from riskloom.runtime import checkpoint, map_concurrently, run_concurrently

MIN_SHARE = 1 / 32

_TYPICAL_CANDIDATE_COUNT = 16
_CONTEXT_KEYS = ("column_no", "context_no", "given")
_CELL_KEYS = ("combination", "column_no")


def impute_categories(
    df: DataFrame,
    columns: Sequence[str],
    settings: ForestImputation = ForestImputation(),
    min_share: float = MIN_SHARE,
) -> DataFrame:
    """Impute nulls in string columns with values observed in the same column. All-null columns stay null.

    Nulls are initialized to the column mode. Duplicate rows are collapsed into one weighted row, so after two
    scans the cost depends on the number of distinct value combinations rather than the row count.

    A context's candidates are its mode and all levels with at least ``min_share`` of its rows; smaller shares count as
    0. This bounds the candidates per cell at any cardinality, even if a column like gender co-occurs with every level.
    """
    if not 0 < min_share <= 1:
        raise ValueError(
            f"The least share must be above 0 and at most 1, not {min_share}."
        )
    modes = column_modes(df, columns)
    imputable_cols = [name for name in columns if name in modes]
    if len(imputable_cols) < 2:
        return fill_nulls(df, modes)

    values_expr = typed_array(map(ident, imputable_cols), "string")
    distinct_df = with_columns(
        aggregate(df, imputable_cols, {"_rows": "count(*)"}), {"_observed": values_expr}
    )
    mode_filled_df = fill_nulls(distinct_df, modes).selectExpr(
        "_rows AS rows", "_observed AS observed", f"{values_expr} AS filled"
    )
    combinations_df = checkpoint(
        with_columns(mode_filled_df, {"combination": "monotonically_increasing_id()"})
    )
    null_counts = combinations_df.selectExpr(
        *(
            f"sum(IF(observed[{i}] IS NULL, rows, 0))"
            for i in range(len(imputable_cols))
        )
    ).first()
    target_indices = [i for i, count in enumerate(null_counts) if count]
    change_rates: list[float] = []
    while target_indices and settings.needs_another_pass(change_rates):
        combinations_df = checkpoint(
            _run_imputation_round(
                combinations_df,
                target_indices,
                len(imputable_cols),
                settings,
                min_share,
            )
        )
        change_rates.append(
            combinations_df.selectExpr("sum(rows * n_changed)").first()[0]
            / sum(null_counts)
        )

    imputed_df = combinations_df.where("observed != filled").selectExpr(
        "observed", "filled AS _filled"
    )
    fill_exprs = {
        name: f"coalesce({ident(name)}, _filled[{i}])"
        for i, name in enumerate(imputable_cols)
    }
    return with_columns(
        LookupTable.of(imputed_df).attach(df, {"observed": values_expr}), fill_exprs
    ).drop("_filled")


def _run_imputation_round(
    combinations_df: DataFrame,
    target_indices: Sequence[int],
    n_columns: int,
    settings: ForestImputation,
    min_share: float,
) -> DataFrame:
    candidates_df = _build_candidates(
        combinations_df, target_indices, n_columns, min_share
    )

    def score_candidates(column_no: int) -> DataFrame:
        column_df = candidates_df.where(f"column_no = {column_no}")
        # Bootstrapping would drop whole combinations regardless of weight, so trees differ only by feature subsampling.
        forest = RandomForestRegressor(
            weightCol="weight",
            bootstrap=False,
            featureSubsetStrategy="0.5",
            **settings.forest,
        )
        return (
            forest.fit(column_df.where("label IS NOT NULL"))
            .transform(column_df.where("label IS NULL"))
            .drop(FEATURES_COL)
        )

    scored_df = union_by_name(
        map_concurrently(combinations_df.sparkSession, score_candidates, target_indices)
    )
    best_df = aggregate(
        scored_df,
        _CELL_KEYS,
        {"level": "min(struct(-prediction, -total_share, -total, level)).level"},
    )
    imputed_df = aggregate(
        best_df,
        ["combination"],
        {"chosen": "map_from_entries(collect_list(struct(column_no, level)))"},
    )
    update_exprs = {
        "filled": "transform(observed, (value, at) -> coalesce(value, chosen[at]))",
        "n_changed": "size(filter(filled, (value, at) -> value != chosen[at]))",
    }
    return with_columns(
        combinations_df.join(imputed_df, "combination", "left"), update_exprs
    ).drop("chosen")


def _build_candidates(
    combinations_df: DataFrame,
    target_indices: Sequence[int],
    n_columns: int,
    min_share: float,
) -> DataFrame:
    """Build candidate rows covering all levels for each cell, with features, ``weight`` and, if observed, ``label``."""
    other_values_expr = "filter(filled, (value, at) -> at != column_no)"
    contexts_df = combinations_df.selectExpr(
        "*", f"explode({typed_array(map(str, target_indices), 'int')}) AS column_no"
    ).selectExpr(
        *_CELL_KEYS,
        "rows",
        "xxhash64(to_json(observed), column_no) AS draw",
        "observed[column_no] AS truth",
        f"posexplode(concat(array(sha2(to_json({other_values_expr}), 256)), {other_values_expr})) AS (context_no, given)",
    )
    observed_df = contexts_df.where("truth IS NOT NULL").withColumnRenamed(
        "truth", "level"
    )
    counts_df = checkpoint(
        aggregate(observed_df, [*_CONTEXT_KEYS, "level"], {"n": "sum(rows)"})
    )
    totals_df = aggregate(
        counts_df.where("context_no = 0"), ["column_no", "level"], {"total": "sum(n)"}
    )
    entry_expr = "struct(int(log2(total)) AS tier, total, level)"
    level_lookup = LookupTable.of(
        totals_df.selectExpr("column_no", "level", f"{entry_expr} AS entry")
    )
    inverted_index, tier_lookup, n_cells = run_concurrently(
        combinations_df.sparkSession,
        lambda: _build_inverted_index(counts_df, level_lookup, min_share),
        lambda: _build_tier_lookup(level_lookup.table),
        lambda: combinations_df.count() * len(target_indices),
    )

    context_stats_expr = "struct(context_no, coalesce(size, 0) - int(truth IS NOT NULL) AS size, leader, entries, counts)"
    sorted_stats_expr = f"array_sort(collect_list({context_stats_expr}), (one, other) -> one.context_no - other.context_no)"
    cells_df = aggregate(
        inverted_index.attach(contexts_df, _CONTEXT_KEYS),
        [*_CELL_KEYS, "rows", "draw", "truth"],
        {"views": sorted_stats_expr},
    )
    cells_df = tier_lookup.attach(
        level_lookup.attach(cells_df, {"column_no": "column_no", "level": "truth"}),
        ["column_no"],
    )
    explicit_levels_expr = "array_distinct(array_compact(array_append(flatten(array_compact(views.entries)), entry)))"
    candidates_df = with_columns(cells_df, {"named": explicit_levels_expr}).selectExpr(
        *_CELL_KEYS,
        "rows",
        "draw",
        "views.size AS sizes",
        f"inline_outer({_candidate_levels_expr(n_columns, min_share)})",
    )
    features_df = with_feature_vector(
        candidates_df.where("n_levels > 0"),
        "concat(shares, sizes, array(double(entry.tier)))",
    ).selectExpr(
        *_CELL_KEYS,
        FEATURES_COL,
        "label",
        "rows * n_levels AS weight",
        "entry.level",
        "entry.total",
        "aggregate(shares, 0D, (total, share) -> total + share) AS total_share",
        "xxhash64(draw, entry.level, n_levels, shares) AS draw",
    )
    return checkpoint_for_training(
        features_df, "draw", n_cells * _TYPICAL_CANDIDATE_COUNT * (2 * n_columns + 1)
    )


def _build_inverted_index(
    counts_df: DataFrame, level_lookup: LookupTable, min_share: float
) -> LookupTable:
    """Map each context to its ``size``, its mode (``leader``), and its candidates' ``entries`` and ``counts``."""
    context_lookup = LookupTable.of(
        aggregate(
            counts_df,
            _CONTEXT_KEYS,
            {"size": "sum(n)", "leader": "min(struct(-n, level)).level"},
        )
    )
    frequent_df = context_lookup.attach(counts_df, _CONTEXT_KEYS).where(
        f"n >= {literal(min_share)} * (size - 1) OR level = leader"
    )
    aggs = {
        "entries": "collect_list(entry)",
        "counts": "map_from_entries(collect_list(struct(level, n)))",
    }
    return LookupTable.of(
        aggregate(
            level_lookup.attach(frequent_df, ["column_no", "level"]),
            [*_CONTEXT_KEYS, "size", "leader"],
            aggs,
        )
    )


def _build_tier_lookup(levels_df: DataFrame) -> LookupTable:
    """Map each column to its frequency ``tiers``, each with its level count and most frequent level."""
    tiered_df = with_columns(levels_df, {"tier": "entry.tier"})
    tier_stats_df = aggregate(
        tiered_df, ["column_no", "tier"], {"head": "max(entry)", "n_levels": "count(*)"}
    )
    return LookupTable.of(
        aggregate(
            tier_stats_df,
            ["column_no"],
            {"tiers": "collect_list(struct(head, n_levels))"},
        )
    )


def _candidate_levels_expr(n_columns: int, min_share: float) -> Sql:
    """Build a cell's candidate array: one element per explicit (``named``) level, and one per tier for the rest."""
    count = "(try_element_at(view.counts, own.level) - int(own.level <=> truth))"
    is_frequent = (
        f"{count} >= {literal(min_share)} * view.size OR own.level = view.leader"
    )
    exact_shares = f"transform(views, view -> coalesce(IF({is_frequent}, try_divide({count}, view.size), NULL), 0D))"
    # Leave-one-out lowers the true level's count by one, which would leak the label. Sampling noise masks this.
    noise = f"hash(draw, own.level, at) / {2**31}D * sqrt(share * (1 - share) / greatest(views[at].size, 1))"
    shares = f"transform({exact_shares}, (share, at) -> share + IF(truth IS NULL, 0, {noise}))"
    level_candidate = f"struct(own AS entry, 1L AS n_levels, int(own.level = truth) AS label, {shares} AS shares)"
    n_remaining_levels = (
        "tier.n_levels - size(filter(named, own -> own.tier = tier.head.tier))"
    )
    tier_candidate = (
        f"struct(tier.head AS entry, {n_remaining_levels} AS n_levels, IF(truth IS NULL, NULL, 0) AS label, "
        f"array_repeat(0D, {n_columns}) AS shares)"
    )
    return f"concat(transform(named, own -> {level_candidate}), transform(tiers, tier -> {tier_candidate}))"
