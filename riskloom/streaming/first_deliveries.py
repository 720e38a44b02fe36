"""Emit the earliest delivery of each application as a stream of inserts and retractions, for exact running sums.

The state store holds the earliest delivery of every id. State is keyed by blocks of consecutive ids, which bounds the
size of each entry and, when ids are dense, lets one call to the state function handle hundreds of them.
"""

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import from_json
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from riskloom.credit.deliveries import DELIVERY_ID
from riskloom.credit.schema import ID_COL
from riskloom.functions.sql import column_list
from riskloom.operators.columns import select_columns

SIGN_COL = "sign"

_BLOCK_BITS = 8
_STATE_SCHEMA = "ids array<bigint>, times array<bigint>, numbers array<bigint>, contents array<string>"


def first_delivery_changes(feed: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Emit ``columns`` with ``sign`` 1 for each delivery that is the earliest seen so far for its id.

    If it supersedes a delivery from a previous batch, that delivery is retracted with ``sign`` -1. A signed sum over
    all batches therefore equals the plain sum over the earliest deliveries, regardless of how late they arrive.
    """
    deliveries = feed.selectExpr(
        f"shiftright({ID_COL}, {_BLOCK_BITS}) AS block",
        f"{ID_COL} AS id",
        "unix_micros(received_at) AS time",
        f"{DELIVERY_ID} AS number",
        f"to_json(struct({column_list(columns)})) AS content",
    )
    # applyInPandasWithState has no map-side aggregation, so deduplicate before the shuffle to limit skew from hot ids.
    deduplicated = deliveries.mapInPandas(
        lambda frames: map(_earliest_per_id, frames), deliveries.schema.toNullable()
    )
    changes = deduplicated.groupBy("block").applyInPandasWithState(
        _update_state,
        f"{SIGN_COL} bigint, content string",
        _STATE_SCHEMA,
        "update",
        GroupStateTimeout.NoTimeout,
    )
    delivery_struct = from_json("content", select_columns(feed, columns).schema)
    return changes.select(SIGN_COL, delivery_struct.alias("delivery")).select(
        SIGN_COL, "delivery.*"
    )


def _earliest_per_id(deliveries: pd.DataFrame) -> pd.DataFrame:
    return deliveries.sort_values(["time", "number"]).drop_duplicates("id")


def _update_state(
    block: tuple, frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    old_state = (
        {delivery[0]: delivery for delivery in zip(*state.get, strict=True)}
        if state.exists
        else {}
    )
    new_state = dict(old_state)
    for frame in frames:
        for delivery in zip(
            *(frame[name].tolist() for name in ("id", "time", "number", "content")),
            strict=True,
        ):
            new_state[delivery[0]] = min(delivery, new_state.get(delivery[0], delivery))
    if changed_ids := [
        key for key, delivery in new_state.items() if delivery != old_state.get(key)
    ]:
        state.update(tuple(map(list, zip(*new_state.values(), strict=True))))
        inserts = [(1, new_state[key][-1]) for key in changed_ids]
        retractions = [
            (-1, old_state[key][-1]) for key in changed_ids if key in old_state
        ]
        yield pd.DataFrame(inserts + retractions, columns=[SIGN_COL, "content"])
