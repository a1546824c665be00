"""Spark session setup, shared storage, and helpers for materializing intermediate results."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cached_property
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from wattledger.errors import ConfigurationError, IntegrityError
from wattledger.sources import files

_RUNTIME_DEFAULTS = {
    # Optimize skewed joins even if that introduces an extra shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Feed lines compress to a few bytes each, so even a small Parquet file is worth splitting.
    "spark.sql.files.openCostInBytes": "512k",
    # For the same reason, a default-sized input split holds more lines than a task can sort in memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    # The same applies to a default-sized shuffle partition once its packed lines or series are exploded.
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # One open writer per month lets a task write month partitions without sorting first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # JSON allows duplicate keys; keep the last value, as most parsers do.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

_STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Clean up unreferenced checkpoints, which would otherwise accumulate in a long-running stream.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A settlement generates a few hundred codegen classes, which a stream reuses in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
}

# Intermediate tables may hold every line of a run, and several of them are on disk at once.
COMPRESSION = "zstd"

# Sorting this many lines while building series takes about 250 MB per task.
LINES_PER_TASK = 500_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Minimum partition counts for splitting a large scan and for coalescing a large shuffle.
_MIN_PARTITIONS_KEYS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_folder_lock = threading.Lock()
_partitions_lock = threading.Lock()
_temp_dir: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def build_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session tuned for these jobs."""
    builder = SparkSession.builder.appName("wattledger")
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(
        builder.config(map={**_STARTUP_DEFAULTS, **(conf or {})}).getOrCreate()
    )


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply the runtime defaults to a running session without overriding explicit settings."""
    for key, value in _RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def scale_partitions(spark: SparkSession, lines: int) -> None:
    """Raise scan and shuffle partition counts so that ``lines`` rows can be sorted without spilling.

    Spark sizes partitions by compressed bytes, a poor estimate for lines that take a few bytes each.
    The counts are never lowered. Small files are not split, and small shuffles are still coalesced.
    """
    num_partitions = -(-lines // LINES_PER_TASK)
    with _partitions_lock:
        if num_partitions > int(
            spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
            or spark.conf.get("spark.sql.shuffle.partitions")
        ):
            spark.conf.set(_INITIAL_PARTITIONS_KEY, num_partitions)
        for key in _MIN_PARTITIONS_KEYS:
            if num_partitions > int(
                spark.conf.get(key, None) or spark.sparkContext.defaultParallelism
            ):
                spark.conf.set(key, num_partitions)


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    context = spark.sparkContext
    with _folder_lock:
        shared_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
        )
        if not shared_dir:
            if not context.master.startswith("local"):
                raise ConfigurationError(
                    "set spark.checkpoint.dir to a folder on shared storage"
                )
            shared_dir = tempfile.mkdtemp(prefix="wattledger-")
        if context.getCheckpointDir() is None:
            context.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new, unique path under the shared directory."""
    return f"{_temp_dir.get() or get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_work(spark: SparkSession) -> Iterator[None]:
    """Place the block's work directories under one temporary directory, which is deleted on exit."""
    with files.new_temporary_folder(spark, get_shared_dir(spark)) as temp_path:
        token = _temp_dir.set(temp_path)
        try:
            yield
        finally:
            _temp_dir.reset(token)


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete a step's shuffle files once its table is written, without waiting for garbage collection."""
    existing_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None)
    if existing_value is None:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        if existing_value is None:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)


def checkpoint(frame: DataFrame) -> DataFrame:
    """Checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    get_shared_dir(frame.sparkSession)
    # A checkpoint keeps its source's attribute IDs, which can make columns ambiguous in a later
    # join of the two. Re-aliasing the columns assigns new IDs.
    return frame.checkpoint().toDF(*frame.columns)


def written(frame: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``frame`` as a Parquet table in the shared directory and read it back.

    Unlike a checkpoint it has size statistics, so Spark can choose a broadcast join before any
    shuffle. Readers also get column pruning, and partition pruning on ``partition_by``.
    """
    spark = frame.sparkSession
    path = new_work_dir(spark, "table")
    frame.write.parquet(
        path, partitionBy=list(partition_by) or None, compression=COMPRESSION
    )
    return spark.read.schema(frame.schema).parquet(path)


def require_empty(violations: DataFrame, message: str) -> None:
    """Raise ``IntegrityError`` with a few sample rows if ``violations`` is not empty."""
    sample_rows = violations.take(3)
    if sample_rows:
        raise IntegrityError(f"{message}: {[row.asDict() for row in sample_rows]}")


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class locked_cached_property(cached_property):
    """A thread-safe ``cached_property``: concurrent callers share one computation's result or exception."""

    def __get__(self, instance: Any, owner: type | None = None) -> Any:
        if instance is None:
            return self
        cache_key = f"_{self.attrname}_outcome"
        new_future = Future()
        future = vars(instance).setdefault(cache_key, new_future)
        if future is new_future:
            try:
                new_future.set_result(super().__get__(instance, owner))
            except BaseException as exc:
                del vars(instance)[cache_key]
                new_future.set_exception(exc)
        return future.result()
