"""Exact deduplication against a persistent index of text digests.

Two texts are equal if they are identical after ASCII lowercasing; null equals empty. The index holds one SHA-256
digest per text ever seen, bucketed and sorted by digest. Each batch is reduced to its distinct digests, a sort-merge
anti-join removes the known ones, and the rest are appended. The index itself is never shuffled or rewritten.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, struct

from riskloom.functions.sql import Sql
from riskloom.llm.corpus import (
    ROW_KEY_EXPR,
    ascii_lower,
    filter_by_row_keys,
    select_texts,
)
from riskloom.operators.joins import skew_join
from riskloom.runtime import stage
from riskloom.sources.versions import latest_version, publish


@dataclass(frozen=True)
class DigestIndex:
    """A persistent index at ``path`` that maps each ``digest`` to the ``keep_id`` of its canonical document.

    Appends are atomic and idempotent: each is a directory of bucket files that is visible only once committed, so a
    failed job leaves the index unchanged and a replayed batch adds nothing. ``n_buckets`` applies only to a new index
    and defaults to the session's shuffle partitions; aim for a few million digests per bucket. Concurrent writers are
    not supported.
    """

    spark: SparkSession
    path: str
    n_buckets: int | None = None

    def add(self, digests: DataFrame) -> None:
        """Append each ``digest`` that is not yet indexed, along with its largest ``doc_id``."""
        with self.opened() as index_df:
            self._write(
                find_new_digests(digests, index_df), on_top_of=self._layout()[1]
            )

    def compact(self) -> None:
        """Merge all appends into one, so that each bucket is a single sorted file again."""
        with self.opened() as index_df:
            self._write(index_df, on_top_of=[])

    @contextmanager
    def opened(self) -> Iterator[DataFrame]:
        """Yield all committed appends as one bucketed table, registered in the catalog until the context exits."""
        n_buckets, appends = self._layout()
        with self._table_name() as table:
            self.spark.sql(
                f"CREATE TABLE {table} (digest binary, keep_id bigint, append string) USING parquet"
                f" PARTITIONED BY (append) CLUSTERED BY (digest) SORTED BY (digest) INTO {n_buckets} BUCKETS"
                f" LOCATION {_quote_path(self.path)}"
            )
            partitions = [
                f"PARTITION (append = '{name}') LOCATION {_quote_path(f'{self.path}/{name}')}"
                for name in appends
            ]
            if partitions:
                self.spark.sql(f"ALTER TABLE {table} ADD {' '.join(partitions)}")
            yield self.spark.table(table).drop("append")

    def _layout(self) -> tuple[int, list[str]]:
        """Return the bucket count and the directory names of the active appends."""
        latest = latest_version(self.spark, self.path)
        if latest is None:
            return (
                self.n_buckets
                or int(self.spark.conf.get("spark.sql.shuffle.partitions")),
                [],
            )
        return latest.notes["n_buckets"], [*latest.notes["on_top_of"], latest.name]

    def _write(self, entries: DataFrame, on_top_of: Sequence[str]) -> None:
        n_buckets = self._layout()[0]
        writer = (
            entries.repartition(n_buckets, "digest")
            .write.bucketBy(n_buckets, "digest")
            .sortBy("digest")
        )
        metadata = {"n_buckets": n_buckets, "on_top_of": on_top_of}
        with self._table_name() as table:
            publish(
                self.spark,
                self.path,
                lambda directory: writer.saveAsTable(table, "parquet", path=directory),
                metadata,
            )

    @contextmanager
    def _table_name(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark supports bucketing only through its catalog. The tables are external, so dropping one deletes no files.
        """
        name = f"digest_index_{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")


def find_new_digests(digests: DataFrame, index_df: DataFrame) -> DataFrame:
    """Return the entries that ``digests`` would add to the index. Duplicates are combined before the shuffle."""
    distinct_digests = digests.groupBy("digest").agg(F.max("doc_id").alias("keep_id"))
    return distinct_digests.join(index_df.hint("merge"), "digest", "left_anti")


def deduplicate(docs: DataFrame, index: DigestIndex, instalments: int = 1) -> DataFrame:
    """Add ``docs`` to the index and flag duplicates.

    Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    An already indexed text retains its original canonical document. Among rows with a new text, the one with the
    largest id is kept; null ids rank last, and only one of several identical rows is kept. ``group_size`` counts
    the rows of ``docs`` with that text. Rerunning the same batch gives the same result.

    A large backfill can be split into ``instalments``: descending id ranges that are committed separately. The result
    does not depend on their number.
    """
    return _flag_duplicates(docs, index, instalments).selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "lower(hex(digest)) AS text_sha256"
    )


def drop_exact_duplicates(docs: DataFrame, index: DigestIndex) -> DataFrame:
    """Add ``docs`` to the index and return the rows that ``deduplicate`` keeps, with all their columns."""
    flagged = stage(
        _flag_duplicates(docs, index, instalments=1).select("row_key", "kept")
    )
    return filter_by_row_keys(docs, flagged, flagged.where("kept"))


def _flag_duplicates(
    docs: DataFrame, index: DigestIndex, instalments: int
) -> DataFrame:
    digests = stage(
        select_texts(docs).selectExpr(
            "doc_id",
            f"unhex(sha2({ascii_lower('text')}, 256)) AS digest",
            f"{ROW_KEY_EXPR} AS row_key",
            "monotonically_increasing_id() AS row_no",
        )
    )
    for id_range in _descending_id_ranges(digests, instalments):
        index.add(digests.where(id_range))
    last_row_no = F.max(struct("doc_id", "row_no"))["row_no"].alias("last_row_no")
    groups = digests.groupBy("digest").agg(count("*").alias("group_size"), last_row_no)
    with index.opened() as index_df:
        groups = stage(groups.join(index_df.hint("merge"), "digest"))
    keep_condition = "row_no = last_row_no AND doc_id <=> keep_id"
    return skew_join(digests, groups, ["digest"], "inner").withColumn(
        "kept", expr(keep_condition)
    )


def _descending_id_ranges(df: DataFrame, n_ranges: int) -> list[Sql]:
    """Return predicates that split all rows into id ranges, highest first. Null ids fall in the last range."""
    min_id, max_id = (
        bound or 0 for bound in df.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    bounds = sorted(
        {min_id + (max_id + 1 - min_id) * i // n_ranges for i in range(n_ranges + 1)},
        reverse=True,
    )
    return [
        f"coalesce(doc_id, {min_id}L) BETWEEN {start}L AND {end - 1}L"
        for end, start in pairwise(bounds)
    ]


def _quote_path(path: str) -> Sql:
    return "'" + path.replace("\\", "\\\\").replace("'", "\\'") + "'"
