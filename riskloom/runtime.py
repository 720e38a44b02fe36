"""Session setup, the shared scratch directory, and lineage truncation that tolerates executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 10
# Cache budget shared by all concurrent fits. Rows that spill to disk are read back on every pass.
CACHE_BYTES_PER_CORE = 768 * 2**20
# Tables this wide dominate a job's output, so Zstandard's better compression is worth the slower writes.
WIDE_TABLE_THRESHOLD = 64

_PARTITION_COUNT_UPPER_BOUND = 2**30
_checkpoint_setup_lock = threading.Lock()


def build_session(
    name: str = "riskloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library does not depend on any of the defaults set here."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Independent fits run in separate scheduler pools so that one fit's large stages cannot starve the others.
        "spark.scheduler.mode": "FAIR",
        # Each stage broadcasts its task binary in a separate block, and training runs thousands of short stages.
        "spark.broadcast.blockSize": "256k",
        # Late data is never dropped, so streaming state is unbounded and belongs on disk rather than on the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    }
    return (
        SparkSession.builder.appName(name)
        .config(map=defaults | (settings or {}))
        .getOrCreate()
    )


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a session on a single machine may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    with _checkpoint_setup_lock:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and sc.master.partition("[")[0] != "local":
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="riskloom-"))
        return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, label: str) -> str:
    """Return a unique, unused path in the shared directory."""
    return f"{get_shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``, preserving its partitioning. Best when downstream reads need all columns."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def parquet_writer(df: DataFrame) -> DataFrameWriter:
    """Return a Parquet writer with dictionary encoding disabled for double columns.

    Derived doubles rarely repeat, and attempting to dictionary-encode them would double the write time.
    """
    encoding = {
        f"parquet.enable.dictionary#{name}": False
        for name, sql_type in df.dtypes
        if sql_type == "double"
    }
    codec = {"compression": "zstd"} if len(df.columns) >= WIDE_TABLE_THRESHOLD else {}
    return df.write.format("parquet").options(**encoding, **codec)


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as scratch Parquet and read it back. Best when downstream reads can prune columns."""
    path = new_scratch_dir(df.sparkSession, "stage")
    parquet_writer(df).save(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan with few input splits across all cores, ahead of expensive per-row work."""
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores) if 2 * df.rdd.getNumPartitions() <= n_cores else df


def break_codegen_stage(df: DataFrame) -> DataFrame:
    """Insert a no-op coalesce to start a new whole-stage codegen stage without a shuffle.

    Operators between two shuffles are otherwise fused into one method, which the JVM will not JIT-compile if it
    exceeds 8,000 bytes.
    """
    return df.coalesce(_PARTITION_COUNT_UPPER_BOUND)


def max_concurrent_fits(
    spark: SparkSession, cached_bytes: int, wanted: int = MAX_CONCURRENT_JOBS
) -> int:
    """Return how many fits to run concurrently, up to ``wanted``, if each caches ``cached_bytes``."""
    cache_budget = CACHE_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    return max(min(cache_budget // max(cached_bytes, 1), wanted), 1)


def map_concurrently(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    at_once: int = MAX_CONCURRENT_JOBS,
) -> list[Result]:
    """Apply ``work`` to independent items concurrently, submitting their Spark jobs in the caller's job group."""
    with ThreadPoolExecutor(at_once) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(work), item) for item in items
        ]
        try:
            return [future.result() for future in futures]
        finally:
            pool.shutdown(cancel_futures=True)


def map_in_pools(
    spark: SparkSession,
    work: Callable[[Item], Result],
    items: Iterable[Item],
    pools: int,
    name: str,
) -> list[Result]:
    """Process any number of long-running items, in order, in the scheduler pools ``<name>-0``, ``<name>-1``, ...

    A pool takes its next item only when idle, and no new item starts after a failure. The pools get equal shares of
    the cluster if ``spark.scheduler.mode`` is ``FAIR``; otherwise their jobs are scheduled FIFO.
    """
    pending = enumerate(items)
    results = {}
    lock = threading.Lock()
    failed = threading.Event()

    def get_next_item() -> tuple[int, Item] | None:
        with lock:
            return None if failed.is_set() else next(pending, None)

    def run_worker(pool_id: int) -> None:
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"{name}-{pool_id}")
        try:
            for index, item in iter(get_next_item, None):
                results[index] = work(item)
        except BaseException:
            failed.set()
            raise

    map_concurrently(spark, run_worker, range(pools), pools)
    return [results[index] for index in range(len(results))]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order."""
    return map_concurrently(spark, lambda step: step(), steps)
