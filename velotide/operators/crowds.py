"""Skew detection, broadcast decisions and partition sizing based on row counts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velotide.session import checkpoint

MAX_GROUP_ROWS = 2_000_000
MAX_BROADCAST_ROWS = 500_000
TASK_ROWS = 500_000

# Expected number of sampled rows for a group of the maximum allowed size.
_SAMPLE_PER_GROUP = 50

# Minimum scan partitions, initial shuffle partitions, and minimum partitions after AQE coalescing.
_TASK_COUNT_SETTINGS = (
    "spark.sql.files.minPartitionNum",
    "spark.sql.shuffle.partitions",
    "spark.sql.adaptive.coalescePartitions.minPartitionNum",
)


def is_small(rows: DataFrame) -> bool:
    """Return whether `rows` is small enough to broadcast. Runs a count, so pass stored or checkpointed data."""
    return rows.count() <= MAX_BROADCAST_ROWS


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Add a broadcast hint if `rows` is small enough. Runs a count, so pass stored or checkpointed data."""
    return F.broadcast(rows) if is_small(rows) else rows


def repartition_by_row_count(rows: DataFrame, *key: str) -> DataFrame:
    """Repartition `rows` by `key` into partitions of about `TASK_ROWS` rows.

    Spark sizes tasks by compressed bytes, a poor estimate of the memory needed to sort repetitive rows.
    Runs a count, so pass stored or checkpointed data.
    """
    num_partitions = max(
        -(-rows.count() // TASK_ROWS), rows.sparkSession.sparkContext.defaultParallelism
    )
    return rows.repartition(num_partitions, *key)


def session_sized_for(*tables: DataFrame) -> SparkSession:
    """Count the stored `tables` and return a session that scans and shuffles about `TASK_ROWS` rows per task.

    Use this for lazy plans that execute after being returned, when temporary config overrides no longer apply.
    Read the tables through the returned session. The original session is not modified, and is returned if one
    task per core is enough.
    """
    spark = tables[0].sparkSession
    num_partitions = -(-max(table.count() for table in tables) // TASK_ROWS)
    if num_partitions <= spark.sparkContext.defaultParallelism:
        return spark
    settings = spark.conf.getAll
    for key in _TASK_COUNT_SETTINGS:
        settings[key] = str(max(num_partitions, int(spark.conf.get(key) or 0)))
    tuned_session = spark.newSession()
    for key, value in settings.items() - tuned_session.conf.getAll.items():
        tuned_session.conf.set(key, value)
    return tuned_session


def find_skewed_groups(
    rows: DataFrame,
    group_cols: Sequence[str],
    max_rows: int = MAX_GROUP_ROWS,
    transform: Callable[[DataFrame], DataFrame] = lambda rows: rows,
) -> DataFrame | None:
    """Return the group keys that exceed roughly `max_rows` rows after the row-wise `transform`, or None if none do.

    Sizes are estimated from a sample, so the result should only affect partitioning, never query output.
    It is checkpointed so that every consumer sees the same keys.
    """
    fraction = min(1.0, _SAMPLE_PER_GROUP / max_rows)
    sample_counts = (
        transform(rows.sample(fraction, seed=0)).groupBy(*group_cols).count()
    )
    skewed_keys = sample_counts.filter(f"count > {max_rows * fraction}").drop("count")
    return (
        None if skewed_keys.isEmpty() else broadcast_if_small(checkpoint(skewed_keys))
    )
