"""Gap detection for regular time series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import minutes


def generate_missing_steps(
    rows: DataFrame,
    key: str,
    time_col: str,
    value_cols: Sequence[str],
    step_minutes: int,
    max_gap_minutes: int,
) -> DataFrame:
    """Generate one row per series `key` and missing timestamp between two rows at most `max_gap_minutes` apart.

    The structs `before` and `after` hold the `time_col` and `value_cols` of those two rows. A series has at
    most one row per step, so the size of its window partition is bounded by its time range.
    """
    step = minutes(step_minutes)
    row = F.struct(time_col, *value_cols)
    start = F.col(f"before.{time_col}")
    end = F.col(f"after.{time_col}")
    return (
        rows.select(
            key,
            row.alias("before"),
            F.lead(row).over(Window.partitionBy(key).orderBy(time_col)).alias("after"),
        )
        .filter((end > start + step) & (end <= start + minutes(max_gap_minutes)))
        .withColumn(
            "steps",
            F.explode(F.expr(f"sequence(1, {max_gap_minutes // step_minutes})")),
        )
        .select(key, (start + step * F.col("steps")).alias(time_col), "before", "after")
        .filter(F.col(time_col) < end)
    )
