"""Upserts stored as an append-only log in partitioned Parquet, with last-write-wins semantics per key.

The log is stored under ``<path>/rows/change_no=<n>/bucket_no=<b>`` and read with a single regular scan. Lookups are
filters on that scan and rely on Spark for partition pruning and row group skipping.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit
from pyspark.sql.types import StructType

from riskloom.functions.sql import ident, column_list
from riskloom.operators.columns import create_local_df, select_columns, with_columns
from riskloom.operators.joins import LookupTable
from riskloom.operators.ranking import deduplicate_by_key
from riskloom.sources.files import HadoopFileSystem
from riskloom.sources.versions import latest_version, publish, require_version

CHANGE, BUCKET = "change_no", "bucket_no"
ROWS_PER_BUCKET = 500_000
MAX_BUCKETS = 4096

Metadata = Mapping[str, Any]


@dataclass(frozen=True)
class ChangeLog:
    """A persisted table with one current row per value of ``keys``, which must be non-null.

    The cost of a write is proportional to the number of incoming rows. As with all saved outputs, commits are atomic,
    so an interrupted write is safe to retry.
    """

    spark: SparkSession
    path: str
    keys: Sequence[str]

    def exists(self) -> bool:
        return latest_version(self.spark, self.path) is not None

    def create(
        self, rows: DataFrame, lookup_cols: Sequence[str] = (), expected_rows: int = 0
    ) -> None:
        """Create the log, hash-partitioned by ``lookup_cols``, which default to the keys.

        Later writes must not change the values of those columns for an existing key.
        """
        if self.exists():
            raise FileExistsError(f"There is already a table at {self.path}.")
        metadata = {
            "schema": rows.schema.toNullable().jsonValue(),
            "keys": list(self.keys),
            "bucket_by": list(lookup_cols or self.keys),
            "n_buckets": min(
                max(math.ceil(expected_rows / ROWS_PER_BUCKET), 1), MAX_BUCKETS
            ),
        }
        self._append(
            rows, metadata | {"last_change": 0, "unfinished": [], "keys_repeat": False}
        )

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace ``rows``, which must have unique keys. The first write creates the table."""
        if self.exists():
            self._append(rows, {**self._notes(), "keys_repeat": True})
        else:
            self.create(rows)

    def insert_new(self, rows: DataFrame) -> None:
        """Insert only the rows whose key is not in the table yet. ``rows`` must have unique keys."""
        if self.exists():
            self._append(self.unknown(rows), self._notes())
        else:
            self.create(rows, expected_rows=rows.count())

    def read(self, fallback_schema: str | None = None) -> DataFrame:
        """Return the current rows. A missing table reads as empty if ``fallback_schema`` is given, else raises."""
        if fallback_schema is not None and not self.exists():
            return create_local_df(self.spark, [], fallback_schema)
        notes = self._notes()
        return self._current(self._entries(notes), notes)

    def matching(self, rows: DataFrame, on: Sequence[str] = ()) -> DataFrame:
        """Return the current rows that match ``rows`` on the keys, or ``on`` the lookup columns given to ``create``."""
        notes, on = self._notes(), list(on or self.keys)
        join_key_schema = StructType(
            [_schema_from_metadata(notes)[name] for name in on]
        )
        lookup = LookupTable.of(
            select_columns(rows, on).to(join_key_schema).dropna().distinct()
        )
        leading_col = col(ident(on[0]))
        can_prune = set(notes["bucket_by"]) <= set(on)
        buckets_agg = collect_set(expr(_bucket(notes))) if can_prune else lit(None)
        min_key, max_key, bucket_ids = lookup.table.agg(
            F.min(leading_col), F.max(leading_col), buckets_agg
        ).first()
        entries = self._entries(notes).where(
            leading_col.between(lit(min_key), lit(max_key))
        )
        if can_prune:
            entries = entries.where(col(BUCKET).isin(bucket_ids))
        return self._current(lookup.attach(entries, on, "inner"), notes)

    def unknown(self, rows: DataFrame) -> DataFrame:
        """Anti-join ``rows`` against the table to find new keys. Only the table's key columns are read."""
        return rows.join(
            select_columns(self.matching(rows), self.keys), list(self.keys), "left_anti"
        )

    def _notes(self) -> Metadata:
        return require_version(self.spark, self.path).notes

    def _entries(self, notes: Metadata) -> DataFrame:
        schema = _schema_from_metadata(notes).add(CHANGE, "long").add(BUCKET, "integer")
        is_committed = (col(CHANGE) <= notes["last_change"]) & ~col(CHANGE).isin(
            notes["unfinished"]
        )
        return (
            self.spark.read.schema(schema)
            .parquet(f"{self.path}/rows")
            .where(is_committed)
        )

    def _current(self, entries: DataFrame, notes: Metadata) -> DataFrame:
        if notes["keys_repeat"]:
            entries = deduplicate_by_key(
                with_columns(entries, {CHANGE: f"-{CHANGE}"}), self.keys, [CHANGE]
            )
        return entries.drop(CHANGE, BUCKET)

    def _append(self, rows: DataFrame, notes: Metadata) -> None:
        """Write ``rows`` as a new change and commit it.

        Directories left by interrupted writes keep their change numbers and are recorded so that readers skip them.
        """
        change_no = notes["last_change"] + 1
        uncommitted = list(notes["unfinished"])
        while HadoopFileSystem(self.spark).exists(
            change_dir := f"{self.path}/rows/{CHANGE}={change_no}"
        ):
            uncommitted.append(change_no)
            change_no += 1
        entries = with_columns(
            rows.to(_schema_from_metadata(notes)), {BUCKET: _bucket(notes)}
        )
        if notes["n_buckets"] > 1:
            entries = entries.hint("rebalance", col(BUCKET))
        entries.sortWithinPartitions(BUCKET, *map(ident, self.keys)).write.partitionBy(
            BUCKET
        ).parquet(change_dir)
        publish(
            self.spark,
            self.path,
            notes={**notes, "last_change": change_no, "unfinished": uncommitted},
        )


def _schema_from_metadata(notes: Metadata) -> StructType:
    return StructType.fromJson(notes["schema"])


def _bucket(notes: Metadata) -> str:
    return (
        f"int(pmod(xxhash64({column_list(notes['bucket_by'])}), {notes['n_buckets']}))"
    )
