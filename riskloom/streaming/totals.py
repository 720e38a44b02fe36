"""Persisted running totals, updated exactly once per micro-batch."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from riskloom.operators.columns import aggregate
from riskloom.sources.tables import load_table, save_table


def add_to_totals(
    increments: DataFrame,
    keys: Sequence[str],
    path: str,
    batch_id: int,
    finalize: Callable[[DataFrame], DataFrame],
) -> None:
    """Add the non-key columns of ``increments`` to the totals by key, apply ``finalize``, and save the result.

    The batch id is saved with the table, making the update idempotent: a batch replayed after a restart is skipped.
    """
    stored_table = load_table(increments.sparkSession, path)
    if stored_table and stored_table.notes["batch_id"] >= batch_id:
        return
    combined = (
        increments.unionByName(stored_table.rows.select(*increments.columns))
        if stored_table
        else increments
    )
    totals = aggregate(
        combined,
        keys,
        {name: f"sum({name})" for name in increments.columns if name not in keys},
    )
    save_table(finalize(totals), path, notes={"batch_id": batch_id})
