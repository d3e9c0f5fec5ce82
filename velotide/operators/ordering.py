"""Cumulative aggregates over a global ordering, without moving the table into a single partition.

Rows are range-partitioned into evenly sized blocks. Each block is processed by its own task,
starting from the aggregate of all preceding blocks.
"""

from __future__ import annotations

import operator
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from velotide.session import checkpoint

_MIN_BIGINT = -(2**63)
_SAMPLE_PER_BLOCK = 100


def assign_blocks_by_order(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Add `block`, a range partition ID that is non-decreasing in `order` and splits the rows evenly.

    Range bounds come from a sample, so the result is checkpointed to ensure that every consumer and
    every retried task sees the same blocks.
    """
    return checkpoint(
        rows.repartitionByRange(*order).withColumn("block", F.spark_partition_id())
    )


def assign_blocks_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Add `block` like `assign_blocks_by_order`, for one integer `key`, without shuffling or checkpointing `rows`.

    The bounds, one per shuffle partition, are quantiles of a sample. They are embedded in the plan as literals,
    so every consumer sees the same blocks. Each row's block is found by binary search.
    """
    num_blocks = max(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), 2)
    sample = rows.select(key).sample(
        min(1.0, _SAMPLE_PER_BLOCK * num_blocks / max(rows.count(), 1)), seed=0
    )
    probabilities = (
        f"array({', '.join(f'{n / num_blocks}D' for n in range(1, num_blocks))})"
    )
    quantiles = sample.agg(
        F.percentile_approx(key, F.expr(probabilities), 10 * num_blocks)
    ).first()[0] or [0]
    bounds = F.expr(f"array({', '.join(f'{bound}L' for bound in quantiles)})")

    rows = rows.withColumn("block", F.lit(0))
    block = F.col("block")
    for power in reversed(range(len(quantiles).bit_length())):
        probe = block + 2**power
        rows = rows.withColumn(
            "block",
            F.when(F.get(bounds, probe - 1) < F.col(key), probe).otherwise(block),
        )
    return rows


def _with_carry(
    blocks: DataFrame,
    agg_expr: Column,
    combine: Callable[[int, int], int],
    identity: int,
) -> DataFrame:
    """Put each block in its own partition and add `_carry`, the combined `agg_expr` of all preceding blocks.

    This collects one integer per shuffle partition to the driver, regardless of table size.
    """
    totals = dict(
        blocks.groupBy("block").agg(F.coalesce(agg_expr, F.lit(identity))).collect()
    )
    preceding_totals = (
        totals.get(block, identity) for block in range(max(totals, default=0))
    )
    carries = [
        f"{carry}L" for carry in accumulate(preceding_totals, combine, initial=identity)
    ]
    carry = F.expr(f"array({', '.join(carries)})[block]")
    return blocks.repartitionById(len(carries), "block").withColumn("_carry", carry)


def _cumulative_window(order: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy("block")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )


def running_total(
    rows: DataFrame, order: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the inclusive cumulative sum of the integer `value_col`. `order` must be unique."""
    blocks = _with_carry(
        assign_blocks_by_order(rows, order), F.sum(value_col), operator.add, 0
    )
    return blocks.withColumn(
        output_col, F.col("_carry") + F.sum(value_col).over(_cumulative_window(order))
    ).drop("block", "_carry")


def running_max(
    rows: DataFrame, key: str, value_col: str, output_col: str
) -> DataFrame:
    """Add `output_col`, the inclusive cumulative max of the integer `value_col`, ordered by the unique integer `key`.

    `rows` is shuffled once but scanned several times, so pass stored or checkpointed data.
    """
    blocks = _with_carry(
        assign_blocks_by_key(rows, key), F.max(value_col), max, _MIN_BIGINT
    )
    return blocks.withColumn(
        output_col,
        F.greatest("_carry", F.max(value_col).over(_cumulative_window([key]))),
    ).drop("block", "_carry")


def assign_ids(
    rows: DataFrame,
    last_id: int,
    batch_key: Sequence[str],
    position_col: str | None = None,
) -> DataFrame:
    """Add a consecutive `id` starting at `last_id` + 1, ordered by `batch_key`, then `position_col`.

    A batch is the rows of one payload, or a single row if there is no `position_col`. Only one narrow
    row per batch is sorted globally; the rows themselves are numbered within each batch, in parallel.
    """
    sizes = rows.groupBy(*batch_key).agg(F.count("*").alias("_size"))
    offsets = running_total(sizes, batch_key, "_size", "_end").selectExpr(
        *batch_key, f"{last_id:d}L + _end - _size AS _offset"
    )
    row_number = (
        F.row_number().over(Window.partitionBy(*batch_key).orderBy(position_col))
        if position_col
        else F.lit(1)
    )
    return (
        rows.join(offsets, list(batch_key))
        .withColumn("id", F.col("_offset") + row_number)
        .drop("_offset")
    )
