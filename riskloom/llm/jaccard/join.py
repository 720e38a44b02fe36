"""Cluster near-duplicate documents as connected components of their Jaccard similarity graph."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.llm.corpus import ROW_KEY_EXPR, filter_by_row_keys, select_texts
from riskloom.llm.jaccard.cells import (
    count_neighbors,
    cluster_similar_sets,
    with_cluster_labels,
)
from riskloom.llm.jaccard.shared_sets import DIGEST_EXPR, build_shared_shingle_sets
from riskloom.llm.jaccard.shingles import Similarity
from riskloom.operators.columns import aggregate
from riskloom.operators.joins import LookupTable, skew_join
from riskloom.runtime import stage

BLOCK_BYTES = 4 * 2**20

_ROW_OVERHEAD_BYTES = 64


def similarity_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``component_size`` for each row.

    ``component_id`` is the smallest id in the row's cluster and ``component_size`` is the cluster's row count. A
    cluster is a connected component of matching rows, and no match is missed; shingles are compared by 64-bit hashes.
    A row without words, including null text, forms a singleton cluster. Identical rows with words match like any other
    duplicates. Rows match on text only, never on id, and ``component_id`` is null only if all ids in the cluster are.
    """
    labelled = _assign_cluster_labels(docs, similarity)
    cluster_stats = aggregate(
        labelled.where("size > 0"),
        ["label"],
        {"first_id": "min(doc_id)", "n_rows": "count(*)"},
    )
    return (
        LookupTable.of(cluster_stats.where("n_rows > 1"))
        .attach(labelled, ["label"])
        .selectExpr(
            "doc_id",
            "size AS n_shingles",
            "coalesce(first_id, doc_id) AS component_id",
            "coalesce(n_rows, 1) AS component_size",
        )
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep the row with the smallest id (nulls last) in each cluster, with all its columns.

    Rows without words are only deduplicated on exact id and text.
    """
    labelled = _assign_cluster_labels(docs, similarity)
    first_row_agg = {"row_key": "min(struct(doc_id IS NULL, doc_id, row_key)).row_key"}
    canonical_keys = aggregate(
        labelled.where("size > 0"), ["label"], first_row_agg
    ).select("row_key")
    return filter_by_row_keys(
        docs,
        labelled,
        canonical_keys.union(labelled.where("size = 0").select("row_key")),
    )


def link_counts(docs: DataFrame, similarity: Similarity = Similarity()) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_links``, the number of other rows it matches (0 if it has no words).

    Exact duplicates are compared once and pairs are never materialized. Unlike clustering, however, counting needs
    every match, so the cost is quadratic in the size of a group of distinct near-duplicates.
    """
    row_keys, sets = _build_keys_and_sets(docs, similarity)
    sets = stage(
        sets.join(aggregate(row_keys, ["digest"], {"n_rows": "count(*)"}), "digest")
    )
    with_counts = sets.join(count_neighbors(sets, similarity), "node", "left")
    totals = with_counts.selectExpr(
        "digest", "IF(size = 0, 0, n_rows - 1 + coalesce(n_links, 0)) AS n_links"
    )
    return skew_join(row_keys, totals, ["digest"], "inner").select("doc_id", "n_links")


def _assign_cluster_labels(docs: DataFrame, similarity: Similarity) -> DataFrame:
    row_keys, sets = _build_keys_and_sets(docs, similarity)
    labelled = with_cluster_labels(
        sets.select("digest", "node", "size"), cluster_similar_sets(sets, similarity)
    )
    return stage(
        skew_join(row_keys, labelled, ["digest"], "inner").select(
            "doc_id", "row_key", "size", "label"
        )
    )


def _build_keys_and_sets(
    docs: DataFrame, similarity: Similarity
) -> tuple[DataFrame, DataFrame]:
    """Return each row's keys and ``digest``, and the shared shingle sets of the distinct texts."""
    texts = select_texts(docs)
    n_bytes = f"octet_length(text) + {_ROW_OVERHEAD_BYTES}L AS n_bytes"
    row_keys = stage(
        texts.selectExpr(
            "doc_id", f"{ROW_KEY_EXPR} AS row_key", f"{DIGEST_EXPR} AS digest", n_bytes
        )
    )
    n_blocks = math.ceil((row_keys.agg(F.sum("n_bytes")).first()[0] or 1) / BLOCK_BYTES)
    return row_keys, stage(build_shared_shingle_sets(texts, n_blocks, similarity))
