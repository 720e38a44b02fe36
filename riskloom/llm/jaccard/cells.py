"""Co-locate candidate matches in tasks of bounded size, without materializing pairs.

Texts with the same ``family`` (blocking key) are likely to match, so each family forms a *cell*, or is salted into
several if it is large. A cell's own texts (``residents``) are indexed, and texts routed from other cells
(``visitors``) probe that index. Clustering takes three passes, each updating a text's cluster ``label``:

1. Each cell is self-joined.
2. A prefix shingle is *unresolved* if its texts span several cells and clusters. Its largest cluster is *dominant*, and
   each text outside that cluster probes the cell of one such cluster. This merges a large group of near-duplicates in
   linear work.
3. A text that is still outside a dominant cluster probes all cells that contain the shingle.

Two matching texts share a prefix shingle, and unless they are already in the same cluster, at least one of them is
outside its dominant cluster. The last pass therefore finds every match that could change a cluster.

The position of the first prefix shingle that two texts share bounds their overlap (positional filtering, Xiao et al.,
2008). Each posting therefore carries the maximum size of a set it could match, ``largest_partner``, and no text is
shuffled to a cell where the sizes rule out every match. This avoids shuffling pages that only share a template. Texts
that pass this filter but fail to join a large cluster cost work proportional to that cluster's size, and this work is
spread over many tasks.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, expr

from riskloom.functions.sql import Sql
from riskloom.llm.batches import RaggedArray
from riskloom.llm.jaccard.components import connected_components
from riskloom.llm.jaccard.divide_skip import (
    InvertedIndex,
    ClusterMerger,
    SharedShingleSet,
)
from riskloom.llm.jaccard.shingles import Similarity
from riskloom.operators.columns import aggregate
from riskloom.operators.joins import LookupTable
from riskloom.runtime import stage

CELL_TEXTS = 128
SHINGLES_PER_CELL = 2**20
VISITORS_PER_TASK = 512

# Size bounds for a group of postings, and the filter that tests whether a posting could match any in that group.
_SIZE_BOUND_AGGREGATES = {
    "least_size": "min(size)",
    "most_accepted": "max(largest_partner)",
}
_LENGTH_FILTER = "least_size <= largest_partner AND size <= most_accepted"

ProbeSets = Iterator[SharedShingleSet] | None
CellResults = Iterable[tuple[int, int]]


def cluster_similar_sets(sets: DataFrame, similarity: Similarity) -> LookupTable:
    """Cluster the output of ``build_shared_shingle_sets``.

    Maps each ``node`` to the smallest node in its cluster as ``label``. Nodes that are their own label are omitted.
    """
    members = _assign_cells(sets.selectExpr("*", "1L AS n_rows"))
    merge_fn = partial(_merge_clusters, similarity)
    labels = LookupTable.of(
        _search(_build_intra_cell_groups(members), merge_fn, "label")
    )
    postings = _postings(members, similarity)
    for route_fn in (
        _route_to_dominant_cell,
        partial(_route_to_all_cells, who="label != leader.label"),
    ):
        postings = stage(
            _filter_candidate_postings(
                with_cluster_labels(postings.drop("label"), labels)
            )
        )
        if postings.isEmpty():
            break
        cell_groups = _build_cross_cell_groups(
            with_cluster_labels(members, labels), LookupTable.of(route_fn(postings))
        )
        merged = LookupTable.of(
            connected_components(_search(cell_groups, merge_fn, "label"))
        )
        relabelled = with_cluster_labels(
            labels.table.selectExpr("node AS member", "label AS node"), merged
        )
        labels = LookupTable.of(
            merged.table.union(relabelled.select("member", "label"))
        )
    return labels


def count_neighbors(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each ``node`` that has a match, with the total ``n_rows`` of its neighbors as ``n_links``.

    ``sets`` is the output of ``build_shared_shingle_sets`` plus an ``n_rows`` column. No match can be skipped here, so
    every text probes all higher-numbered cells that share one of its prefix shingles.
    """
    members = _assign_cells(sets).withColumn("label", col("node"))
    postings = stage(
        _filter_candidate_postings(
            _postings(members, similarity).withColumn("label", col("node"))
        )
    )
    probe_targets = LookupTable.of(
        _route_to_all_cells(postings, who="true", where="host > cell")
    )
    cell_groups = _build_cross_cell_groups(members, probe_targets).unionByName(
        _build_intra_cell_groups(members)
    )
    counts = _search(cell_groups, partial(_count_cell_neighbors, similarity), "n_links")
    return aggregate(counts, ["node"], {"n_links": "sum(n_links)"})


def with_cluster_labels(rows: DataFrame, labels: LookupTable) -> DataFrame:
    return labels.attach(rows, ["node"]).withColumn("label", coalesce("label", "node"))


def _assign_cells(sets: DataFrame) -> DataFrame:
    candidates = sets.where("family IS NOT NULL")
    n_cells = (
        f"ceil(greatest(count(*) / {CELL_TEXTS}, sum(n_shared) / {SHINGLES_PER_CELL}))"
    )
    large_families = LookupTable.of(
        aggregate(candidates, ["family"], {"n_cells": n_cells}).where("n_cells > 1")
    )
    cell = expr("xxhash64(family, pmod(xxhash64(node), n_cells))")
    return large_families.attach(candidates, ["family"]).withColumn("cell", cell)


def _postings(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per text and prefix ``shingle``, with the largest set size that can match from that position."""
    max_size_sum = (
        f"(n_shared - place) * {100 + similarity.percent} div {similarity.percent}"
    )
    exploded = members.selectExpr(
        "node", "cell", "size", "n_shared", "posexplode(prefix) AS (place, shingle)"
    )
    return exploded.selectExpr(
        "node", "cell", "shingle", "size", f"{max_size_sum} - size AS largest_partner"
    )


def _filter_candidate_postings(postings: DataFrame) -> DataFrame:
    unresolved_agg = {
        "in_doubt": "min(label) < max(label) AND min(cell) < max(cell) AND min(size) <= max(largest_partner)"
    }
    shingles = (
        aggregate(postings, ["shingle"], unresolved_agg | _SIZE_BOUND_AGGREGATES)
        .where("in_doubt")
        .drop("in_doubt")
    )
    return (
        LookupTable.of(shingles)
        .attach(postings, ["shingle"], "inner")
        .where(_LENGTH_FILTER)
        .drop(*_SIZE_BOUND_AGGREGATES)
    )


def _largest_cluster_by_cell(postings: DataFrame) -> DataFrame:
    cluster_sizes = postings.groupBy("shingle", "cell", "label").count()
    return aggregate(
        cluster_sizes,
        ["shingle", "cell"],
        {"strongest": "max(struct(count, label, cell))"},
    )


def _find_dominant_clusters(postings: DataFrame) -> LookupTable:
    """Return each shingle's dominant cluster as ``leader`` and a fingerprint of its set of cells as ``route``."""
    aggregations = {"leader": "max(strongest)", "route": "bit_xor(cell)"}
    return LookupTable.of(
        aggregate(_largest_cluster_by_cell(postings), ["shingle"], aggregations)
    )


def _route_to_dominant_cell(postings: DataFrame) -> DataFrame:
    probes = (
        _find_dominant_clusters(postings)
        .attach(postings, ["shingle"])
        .where("label != leader.label AND cell != leader.cell")
    )
    return aggregate(probes, ["node"], {"host": "max(leader).cell"})


def _route_to_all_cells(
    postings: DataFrame, who: Sql, where: Sql = "host != cell"
) -> DataFrame:
    routed = _find_dominant_clusters(postings).attach(postings, ["shingle"])
    target_cells = LookupTable.of(
        aggregate(routed, ["route", "cell"], _SIZE_BOUND_AGGREGATES).withColumnRenamed(
            "cell", "host"
        )
    )
    max_size_agg = {"largest_partner": "max(largest_partner)"}
    probes = aggregate(
        routed.where(who), ["node", "cell", "route", "size"], max_size_agg
    )
    return (
        target_cells.attach(probes, ["route"])
        .where(where)
        .where(_LENGTH_FILTER)
        .select("node", "host")
        .distinct()
    )


def _build_intra_cell_groups(members: DataFrame) -> DataFrame:
    """Build one group per cell. These groups have no probe rows, so each is self-joined."""
    singletons = members.withColumn("label", col("node"))
    return singletons.selectExpr(
        "cell", "-1L AS copy", "false AS is_visitor", *SharedShingleSet._fields
    )


def _build_cross_cell_groups(
    members: DataFrame, probe_targets: LookupTable
) -> DataFrame:
    """Group each target cell with its probes. A hot cell is replicated and its probes are salted across replicas."""
    target_cells = LookupTable.of(
        aggregate(
            probe_targets.table,
            ["host"],
            {"n_copies": f"ceil(count(*) / {VISITORS_PER_TASK})"},
        )
    )
    build_side = target_cells.attach(members, {"host": "cell"}, "inner").selectExpr(
        "cell",
        "explode(sequence(0, n_copies - 1)) AS copy",
        "false AS is_visitor",
        *SharedShingleSet._fields,
    )
    probe_side = target_cells.attach(
        probe_targets.attach(members, ["node"], "inner"), ["host"]
    )
    salt = "pmod(xxhash64(node, host), n_copies)"
    return build_side.union(
        probe_side.selectExpr("host", salt, "true", *SharedShingleSet._fields)
    )


def _search(
    meetings: DataFrame,
    examine: Callable[[list[SharedShingleSet], ProbeSets], CellResults],
    result: str,
) -> DataFrame:
    """Apply ``examine`` to each cell group and return its output as ``node`` and a column named by ``result``.

    Only the build side is held in memory; probes are streamed.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        output_rows = []
        for _, group in groupby(_unpack_batches(batches), itemgetter(0)):
            sides = (
                (shingle_set for _, _, shingle_set in side)
                for _, side in groupby(group, itemgetter(1))
            )
            output_rows += examine(list(next(sides)), next(sides, None))
        yield pa.record_batch(
            list(np.array(output_rows, np.int64).reshape(-1, 2).T),
            names=["node", result],
        )

    partitioned = meetings.repartition("cell", "copy").sortWithinPartitions(
        "cell", "copy", "is_visitor"
    )
    return partitioned.mapInArrow(search_partition, f"node bigint, {result} bigint")


def _unpack_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[int, int], bool, SharedShingleSet]]:
    for batch in batches:
        rows = batch.drop_columns("shingles").to_pylist()
        for row, shingles in zip(
            rows, RaggedArray.of_binary(batch["shingles"], np.uint64), strict=True
        ):
            yield (row.pop("cell"), row.pop("copy")), row.pop(
                "is_visitor"
            ), SharedShingleSet(shingles=shingles, **row)


def _merge_clusters(
    similarity: Similarity, residents: list[SharedShingleSet], visitors: ProbeSets
) -> CellResults:
    # Start with the texts that have the fewest unique shingles: they match most often, and merges save comparisons.
    residents.sort(
        key=lambda member: (member.size - len(member.shingles), member.label)
    )
    if visitors is None:
        merger = ClusterMerger(residents, similarity)
        merger.link_members()
    else:
        merger = ClusterMerger(
            sorted(residents, key=lambda member: member.label), similarity
        )
        for probe in visitors:
            merger.link_visitor(probe)
    return merger.merges()


def _count_cell_neighbors(
    similarity: Similarity, residents: list[SharedShingleSet], visitors: ProbeSets
) -> CellResults:
    index = InvertedIndex(residents, similarity)
    counts = Counter()
    for stop, query in (
        enumerate(residents)
        if visitors is None
        else ((len(residents), probe) for probe in visitors)
    ):
        for position in index.partners(query, stop):
            counts[query.label] += residents[position].n_rows
            counts[residents[position].label] += query.n_rows
    return counts.items()
