"""Model weights stored as a table in shared storage. Executors read and write it directly; it is never broadcast."""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame

from riskloom.llm.lm.classes import BRANCHING_FACTOR
from riskloom.runtime import new_scratch_dir

_SLAB_SCHEMA = "slab bigint, weights binary, effort binary"
_SLABS_PER_BATCH = 8


@dataclass(frozen=True)
class WeightTable:
    """Float16 weights and per-row AdaGrad accumulators (``effort``), stored in slabs. Missing slabs are all zeros."""

    n_rows: int
    n_slabs: int
    folder: str | None = None

    def read(self) -> tuple[np.ndarray, np.ndarray]:
        """Load the weights and accumulators. Runs on executors, so PyArrow must be able to open the shared storage."""
        weights = np.zeros((self.n_rows, BRANCHING_FACTOR), np.float16)
        accumulators = np.zeros(self.n_rows, np.float32)
        for record in self._slabs() if self.folder else ():
            weights.reshape(self.n_slabs, -1)[record["slab"]] = np.frombuffer(
                record["weights"], np.float16
            )
            accumulators.reshape(self.n_slabs, -1)[record["slab"]] = np.frombuffer(
                record["effort"], np.float32
            )
        return weights, accumulators

    def _slabs(self) -> Iterator[dict]:
        filesystem, path = FileSystem.from_uri(self.folder)
        for file_info in filesystem.get_file_info(FileSelector(path)):
            if file_info.extension == "parquet":
                with pq.ParquetFile(
                    file_info.path, filesystem=filesystem
                ) as parquet_file:
                    for batch in parquet_file.iter_batches(
                        _SLABS_PER_BATCH, use_threads=False
                    ):
                        yield from batch.to_pylist()
        pa.default_memory_pool().release_unused()


def apply_updates(table: WeightTable, updates: DataFrame, n_tasks: int) -> WeightTable:
    """Write a new table, adding each slab's ``change`` to its weights and the tasks' mean ``effort`` to its own."""
    spark = updates.sparkSession

    def merge_slab(key: tuple, group: pa.Table) -> pa.Table:
        rows = group.to_pylist()
        weights = sum(np.frombuffer(row["weights"], np.float16) for row in rows)
        accumulators = sum(
            np.frombuffer(row["effort"], np.float32) / row["n_tasks"] for row in rows
        )
        return pa.table(
            {
                "slab": [key[0].as_py()],
                "weights": [weights.tobytes()],
                "effort": [accumulators.tobytes()],
            }
        )

    slabs = updates.selectExpr(
        "slab", "change AS weights", "effort", f"{n_tasks} AS n_tasks"
    )
    if table.folder:
        slabs = slabs.union(
            spark.read.schema(_SLAB_SCHEMA).parquet(table.folder).selectExpr("*", "1")
        )
    output_dir = new_scratch_dir(spark, "weights")
    slabs.groupBy("slab").applyInArrow(merge_slab, _SLAB_SCHEMA).write.option(
        "parquet.enable.dictionary", False
    ).parquet(output_dir)
    return replace(table, folder=output_dir)
