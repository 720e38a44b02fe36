"""Distributed summation of fixed-shape NumPy arrays computed over all rows of a table."""

import math
from collections.abc import Callable, Iterable, Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame

# Maximum number of partial sums that any task, or the driver, holds at once.
FAN_IN = 64
# Training collects sums hundreds of times, so partial sums totalling more than this are merged on the executors first.
MAX_FETCHED_BYTES = 2 * 2**20

_PARTIAL_SUMS_SCHEMA = "task bigint, sums binary"


def sum_over_batches(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray], shape: tuple
) -> np.ndarray:
    """Apply ``batch_fn`` to each Arrow batch and sum the resulting arrays of the given ``shape``."""
    return sum_over_tasks(
        df, lambda batches: sum(map(batch_fn, batches), np.zeros(shape)), shape
    )


def sum_over_tasks(
    df: DataFrame,
    partition_fn: Callable[[Iterator[pa.RecordBatch]], np.ndarray],
    shape: tuple,
) -> np.ndarray:
    """Apply ``partition_fn`` to each task's Arrow batches and sum the resulting float64 arrays.

    Only the partial sums are transferred. They are tree-reduced in task order, so rounding is deterministic.
    """

    def compute_partial_sum(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            {
                "task": [TaskContext.get().partitionId()],
                "sums": [partition_fn(batches).tobytes()],
            }
        )

    def sum_partials(partials: pa.Table) -> np.ndarray:
        sorted_sums = partials.sort_by("task")["sums"].to_pylist()
        return sum(
            (np.frombuffer(sums).reshape(shape) for sums in sorted_sums),
            np.zeros(shape),
        )

    def merge_group(key: tuple, partials: pa.Table) -> pa.Table:
        return pa.table(
            {"task": [key[0].as_py()], "sums": [sum_partials(partials).tobytes()]}
        )

    partials_df = df.mapInArrow(compute_partial_sum, _PARTIAL_SUMS_SCHEMA)
    n_tasks = df.rdd.getNumPartitions()
    n_bytes = math.prod(shape) * np.dtype(float).itemsize
    while n_tasks > FAN_IN or (n_tasks > 1 and n_tasks * n_bytes > MAX_FETCHED_BYTES):
        groups = partials_df.selectExpr("*", f"task div {FAN_IN} AS together").groupBy(
            "together"
        )
        partials_df = groups.applyInArrow(merge_group, _PARTIAL_SUMS_SCHEMA)
        n_tasks = -(-n_tasks // FAN_IN)
    return sum_partials(partials_df.toArrow())


def sum_over_partitions(
    blocks: RDD, partition_fn: Callable[[Iterable], np.ndarray]
) -> np.ndarray:
    """Like ``sum_over_tasks``, for cached NumPy blocks read so often that query planning overhead would add up."""

    def sum_partials(partials: Iterable[tuple[int, np.ndarray]]) -> np.ndarray:
        return sum(sums for _, sums in sorted(partials, key=itemgetter(0)))

    partials_rdd = blocks.mapPartitionsWithIndex(
        lambda index, partition: [(index, partition_fn(partition))]
    )
    n_tasks = blocks.getNumPartitions()
    fan_in = FAN_IN
    while n_tasks > fan_in:
        n_tasks = -(-n_tasks // fan_in)
        partials_rdd = partials_rdd.groupBy(
            lambda partial: partial[0] // fan_in, n_tasks
        ).mapValues(sum_partials)
    return sum_partials(partials_rdd.collect())
