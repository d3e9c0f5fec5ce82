"""Spark session configuration, the shared scratch directory, and checkpoint, cache and concurrency helpers."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.util import inheritable_thread_target

from velotide.files import FileSystem
from velotide.schemas import to_ddl

# Static settings that can't be changed after the session starts.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    # One load batch generates more classes than the default cache size of 100, so the next would recompile them.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression slows down plan building.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Applied only when not already set by the cluster or the caller.
DEFAULT_SETTINGS = {
    # Split skewed join partitions even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress about 100x in Parquet. Without the next three settings, Spark underestimates the
    # data size and broadcasts millions of rows, or reads, parses or writes them in a single task.
    "spark.sql.sources.fileCompressionFactor": "10",
    "spark.sql.files.openCostInBytes": "128k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "32k",
    # For the same reason, the default partition sizes would give each task tens of millions of rows to sort.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    # Let a task keep one writer open per date partition instead of sorting all its rows by date first.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}

# For internal directories. Only this library reads them, and it never checks for a _SUCCESS marker.
PRIVATE_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}

# For tables and checkpoints. Row groups can't be split across tasks, so keep them small.
PARQUET_WRITE_OPTIONS = {
    **PRIVATE_WRITE_OPTIONS,
    "compression": "zstd",
    "parquet.block.size": str(8 * 2**20),
}

# Checkpoint directories created in the innermost active `scratch_scope`, if any.
_scratch_scope: ContextVar[list[str] | None] = ContextVar("scratch_scope", default=None)

# Maps each DataFrame returned by `checkpoint` to its directory.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def build_session(
    name: str = "velotide", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for this library's jobs. `settings` take precedence over all other settings."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_SETTINGS, **(settings or {})})
        .getOrCreate()
    )
    _apply_defaults(spark)
    return spark


@contextmanager
def default_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply `DEFAULT_SETTINGS` to an existing session, restoring its configuration on exit."""
    applied_keys = _apply_defaults(spark)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_defaults(spark: SparkSession) -> list[str]:
    unset_keys = [key for key in DEFAULT_SETTINGS if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, DEFAULT_SETTINGS[key])
    return unset_keys


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate keys when parsing JSON, as the standard permits. The last value is used.

    Spark reads this setting only at execution time, so it stays set for the lifetime of the session.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        return checkpoint_dir.rstrip("/")
    if sc.getCheckpointDir() is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="velotide-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/velotide/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Track the checkpoints created inside the block and delete them on exit."""
    checkpoint_dirs: list[str] = []
    token = _scratch_scope.set(checkpoint_dirs)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for checkpoint_dir in checkpoint_dirs:
            FileSystem(spark, checkpoint_dir).discard(checkpoint_dir)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly materialize `rows` in the shared directory so that they survive executor loss.

    The checkpoint is stored as Parquet, so downstream plans get column pruning and accurate size statistics.
    """
    spark = rows.sparkSession
    checkpoint_dir = new_scratch_path(spark, "checkpoint")
    if (scope_dirs := _scratch_scope.get()) is not None:
        scope_dirs.append(checkpoint_dir)
    rows.write.options(**PARQUET_WRITE_OPTIONS).parquet(checkpoint_dir)
    checkpoint_df = spark.read.schema(rows.schema).parquet(checkpoint_dir)
    _folders[checkpoint_df] = checkpoint_dir
    return checkpoint_df


def replace_checkpoint(previous_df: DataFrame, rows: DataFrame) -> DataFrame:
    """Checkpoint `rows`, then delete the checkpoint of `previous_df`, so that a loop keeps only its latest state."""
    checkpoint_df = checkpoint(rows)
    if previous_dir := _folders.pop(previous_df, None):
        FileSystem(rows.sparkSession, previous_dir).discard(previous_dir)
    return checkpoint_df


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], columns: Mapping[str, str]
) -> DataFrame:
    """Build a small DataFrame (e.g. one row per date) as a plan literal, so reading it needs no Python worker."""
    rows_json = json.dumps([dict(zip(columns, row)) for row in rows], default=str)
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), f"array<struct<{to_ddl(columns)}>>"))
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the actions inside the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override one session setting for the duration of the block."""
    previous_value = spark.conf.get(key)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.set(key, previous_value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, wait for all of them, and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
