"""Lookup joins that broadcast tables measured to be small and otherwise salt hot keys."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, desc, expr
from pyspark.sql.types import AtomicType

from riskloom.functions.sql import Sql, all_not_null, ident, column_list
from riskloom.operators.columns import columns_of_type, select_columns, with_columns
from riskloom.runtime import checkpoint

BROADCAST_ROWS = 100_000
BROADCAST_BYTES = 32 * 2**20

HOT_KEY_ROWS = 25_000
MAX_HOT_KEYS = 4096
_SAMPLES_PER_HOT_KEY = 100
# Salts are hashed to partitions, so an even distribution needs many more salts than partitions.
_SALTS_PER_PARTITION = 32


def fits_broadcast(df: DataFrame) -> bool:
    """Check ``df`` against both broadcast limits. Size is measured on the executors by casting rows to strings."""
    n_rows, n_bytes = df.selectExpr(
        "count(*)", "sum(octet_length(string(struct(*))))"
    ).first()
    return n_rows <= BROADCAST_ROWS and (n_bytes or 0) <= BROADCAST_BYTES


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of a set of key columns, stored as estimated row counts by key hash."""

    keys: Sequence[str]
    rows_by_digest: Mapping[int, float]

    @property
    def rows(self) -> int:
        return round(sum(self.rows_by_digest.values()))

    @property
    def condition(self) -> Sql:
        """SQL predicate that matches rows with a hot key."""
        return self._is_among(self.rows_by_digest)

    def pieces(self, limit: int) -> Sql:
        """Build an expression for a key's salt count: higher for hotter keys, up to ``limit``, and 1 for regular keys."""
        hashes_by_salt_count = defaultdict(list)
        for key_hash, n_rows in self.rows_by_digest.items():
            hashes_by_salt_count[
                min(limit, 4 ** math.ceil(math.log(n_rows / HOT_KEY_ROWS, 4) + 1))
            ].append(key_hash)
        branches = (
            f"WHEN {self._is_among(hashes)} THEN {n_salts}"
            for n_salts, hashes in hashes_by_salt_count.items()
        )
        return f"CASE {' '.join(branches)} ELSE 1 END"

    def _is_among(self, hashes: Iterable[int]) -> Sql:
        return f"({all_not_null(self.keys)} AND {_key_hash(self.keys)} IN ({', '.join(f'{h}L' for h in hashes)}))"


def _key_hash(keys: Sequence[str]) -> Sql:
    return f"xxhash64({column_list(keys)})"


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Detect keys with more than roughly ``HOT_KEY_ROWS`` rows. Return ``None`` if there are none.

    Detection is based on a sample and only affects partitioning, never results. A key outside the
    ``MAX_HOT_KEYS`` most frequent accounts for too small a fraction of the table to need splitting.
    """
    fraction = min(1.0, _SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS)
    sample_df = (
        select_columns(df, keys).sample(fraction, seed=0).where(all_not_null(keys))
    )
    counts_df = (
        sample_df.groupBy(expr(_key_hash(keys)))
        .count()
        .where(f"count > {HOT_KEY_ROWS * fraction}")
    )
    top_keys = counts_df.orderBy(desc("count")).take(MAX_HOT_KEYS)
    return (
        HotKeys(keys, {key_hash: count / fraction for key_hash, count in top_keys})
        if top_keys
        else None
    )


def skew_join(
    rows: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Left- or inner-join skewed ``rows`` to a ``table`` of any size that has few rows per key.

    Rows with a hot or null key are salted to spread them across shuffle partitions. In ``table``, only the
    rows for hot keys are replicated, once per salt.
    """
    hot_keys = find_hot_keys(rows, keys)
    n_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = hot_keys.pieces(_SALTS_PER_PARTITION * n_partitions) if hot_keys else "1"
    # The salt must spread out identical rows without depending on row order, which can change on task retry.
    salt_cols = columns_of_type(rows, (AtomicType,), exclude=keys)[:1]
    salt_hash = f"hash({', '.join(['spark_partition_id()', *map(ident, salt_cols)])})"
    salt = f"IF({all_not_null(keys)}, pmod({salt_hash}, {n_salts}), {salt_hash})"
    key_casts = {
        key: f"try_cast({ident(key)} AS {rows.schema[key].dataType.simpleString()})"
        for key in keys
    }
    replicated_df = with_columns(table, key_casts).selectExpr(
        "*", f"explode_outer(sequence(0, {n_salts} - 1)) AS _salt"
    )
    joined_df = with_columns(rows, {"_salt": salt}).join(
        replicated_df, [*keys, "_salt"], how
    )
    return select_columns(
        joined_df,
        [*rows.columns, *(name for name in table.columns if name not in keys)],
    )


@dataclass(frozen=True)
class LookupTable:
    """A table with few rows per key, materialized and size-checked for reuse across joins."""

    table: DataFrame
    small: bool

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Checkpoint ``df`` to shared storage, and coalesce it to one partition if it is small enough to broadcast."""
        table = checkpoint(df)
        return (
            cls(table.coalesce(1), small=True)
            if fits_broadcast(table)
            else cls(table, small=False)
        )

    def view(self, narrow: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply a filter or projection. A small table stays broadcastable, and a large one may become so."""
        narrowed_df = narrow(self.table)
        if not self.small and fits_broadcast(narrowed_df):
            return type(self)(checkpoint(narrowed_df).coalesce(1), small=True)
        return type(self)(narrowed_df, self.small)

    def attach(
        self, rows: DataFrame, on: Sequence[str] | Mapping[str, Sql], how: str = "left"
    ) -> DataFrame:
        """Join the lookup table's non-key columns onto ``rows``. Null keys never match.

        ``on`` lists shared join keys, or maps the table's key columns to expressions over ``rows``.
        """
        key_exprs = (
            on if isinstance(on, Mapping) else {name: ident(name) for name in on}
        )
        key_aliases = {name: f"_key_{i}" for i, name in enumerate(key_exprs)}
        lookup_df = self.table.withColumnsRenamed(key_aliases)
        if self.small:
            join_condition = " AND ".join(
                f"({key_exprs[name]}) = {alias}" for name, alias in key_aliases.items()
            )
            joined_df = rows.join(broadcast(lookup_df), expr(join_condition), how)
        else:
            keyed_df = with_columns(
                rows, {alias: key_exprs[name] for name, alias in key_aliases.items()}
            )
            joined_df = skew_join(keyed_df, lookup_df, list(key_aliases.values()), how)
        return joined_df.drop(*key_aliases.values())
