"""Operators on each station's readings, ordered by `created_at`, then `id`.

One station can account for a large share of the log, so a window partitioned by station would be
skewed. Readings are instead split into slices by station and hour, and results are merged at the
slice boundaries. A slice that is still too large for one task, for example after a burst of
readings in a single second, is split further into evenly sized blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velotide.functions.clock import hour_floor, minutes, subtract_hours
from velotide.operators.crowds import (
    MAX_GROUP_ROWS,
    broadcast_if_small,
    find_skewed_groups,
)
from velotide.operators.ordering import assign_blocks_by_order
from velotide.session import checkpoint

_SLICE = ["station_id", "hour_start"]
_ORDER = ["created_at", "id"]


def _slice_by_hour(readings: DataFrame, overlap_minutes: int | None) -> DataFrame:
    """Add `hour_start`. Readings in the last `overlap_minutes` of an hour are also copied into the next hour."""
    sliced = readings.withColumn("hour_start", hour_floor("created_at"))
    if overlap_minutes is None:
        return sliced
    in_overlap = F.col("created_at") >= F.col("hour_start") + minutes(
        60 - overlap_minutes
    )
    hours = F.when(
        in_overlap, F.array("hour_start", subtract_hours("hour_start", -1))
    ).otherwise(F.array("hour_start"))
    return sliced.withColumn("hour_start", F.explode(hours))


def partition_readings(
    readings: DataFrame, max_rows: int | None, overlap_minutes: int | None = None
) -> tuple[DataFrame, list[str]]:
    """Slice `readings` by station and hour, splitting slices that exceed roughly `max_rows` into blocks.

    Returns the readings and their partition columns. Pass `max_rows=None` to skip skew detection
    when the slices are known to be small.
    """
    sliced = _slice_by_hour(readings, overlap_minutes)
    skewed_keys = None
    if max_rows is not None:
        skewed_keys = find_skewed_groups(
            readings,
            _SLICE,
            max_rows,
            lambda sample: _slice_by_hour(sample, overlap_minutes),
        )
    if skewed_keys is None:
        return sliced, _SLICE
    unskewed_rows = sliced.join(skewed_keys, _SLICE, "left_anti").withColumn(
        "block", F.lit(None).cast("int")
    )
    skewed_rows = assign_blocks_by_order(
        sliced.join(skewed_keys, _SLICE, "left_semi"), _SLICE + _ORDER
    )
    return unskewed_rows.unionByName(skewed_rows), [*_SLICE, "block"]


def with_previous(
    readings: DataFrame,
    value_cols: Sequence[str],
    within_minutes: int | None,
    max_rows: int = MAX_GROUP_ROWS,
) -> DataFrame:
    """Add a `previous` struct that holds the preceding reading from the same station.

    The two readings must be at most `within_minutes` (up to 60) apart or, if None, in the same clock hour.
    Readings with no such predecessor are dropped. `hour_start` is the later reading's hour. Unless a
    skewed slice was split, the result is already partitioned by station and hour.
    """
    if within_minutes is not None and not 0 <= within_minutes <= 60:
        raise ValueError(
            f"within_minutes must be between 0 and 60, got {within_minutes}"
        )
    # Overlap the slices, since the predecessor of an hour's first reading may be in the previous hour.
    sliced, partition_cols = partition_readings(
        readings.select("station_id", *_ORDER, *value_cols), max_rows, within_minutes
    )
    window = Window.partitionBy(*partition_cols).orderBy(*_ORDER)
    lags = (F.lag(name).over(window).alias(name) for name in (*_ORDER, *value_cols))
    paired = sliced.withColumn("previous", F.struct(*lags))
    if partition_cols != _SLICE:
        block_ends = (
            sliced.filter("block IS NOT NULL")
            .groupBy(*partition_cols)
            .agg(F.max(F.struct(*_ORDER, *value_cols)).alias("end"))
        )
        previous_ends = block_ends.withColumn(
            "end", F.lag("end").over(Window.partitionBy(*_SLICE).orderBy("block"))
        )
        paired = (
            paired.join(
                broadcast_if_small(checkpoint(previous_ends)), partition_cols, "left"
            )
            .withColumn(
                "previous", F.expr("IF(previous.created_at IS NULL, end, previous)")
            )
            .drop("end", "block")
        )

    paired = paired.filter(
        "previous.created_at IS NOT NULL AND created_at >= hour_start"
    )
    if within_minutes is None:
        return paired
    return paired.filter(
        F.col("created_at") <= F.col("previous.created_at") + minutes(within_minutes)
    )


def collapse_runs(
    readings: DataFrame,
    value_cols: Sequence[str],
    carry: Sequence[str] = (),
    max_rows: int | None = MAX_GROUP_ROWS,
) -> DataFrame:
    """Collapse each run of a station's consecutive readings with equal `value_cols` (null-safe) into one row.

    Besides `station_id` and `value_cols`, a run has `first_id`, `first_seen`, `last_seen`, `readings`,
    the `carry` columns of its first reading, and `next_seen`, the start time of the next run.
    """
    sliced, partition_cols = partition_readings(
        readings.select("station_id", *_ORDER, *value_cols, *carry), max_rows
    )
    return _merge_boundary_runs(
        checkpoint(_find_runs_per_partition(sliced, partition_cols, value_cols, carry)),
        value_cols,
        carry,
    )


def _find_runs_per_partition(
    sliced: DataFrame,
    partition_cols: Sequence[str],
    value_cols: Sequence[str],
    carry: Sequence[str],
) -> DataFrame:
    """Find the runs within each partition. `leads` flags the first run, and the last has a null `next_seen`."""
    over = (
        f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY {', '.join(_ORDER)})"
    )

    def differs_from(offset_fn: str) -> str:
        changes = (
            f"`{name}` IS DISTINCT FROM {offset_fn}(`{name}`) {over}"
            for name in value_cols
        )
        return " OR ".join([f"{offset_fn}(created_at) {over} IS NULL", *changes])

    def get_run_end(name: str) -> str:
        # After filtering to run boundaries, a run's last reading is either its first row or the next row.
        return f"IF(closes, {name}, lead({name}) {over})"

    flagged = sliced.selectExpr(
        "*",
        f"row_number() {over} AS place",
        f"lead(created_at) {over} AS next_time",
        f"{differs_from('lag')} AS opens",
        f"{differs_from('lead')} AS closes",
    )
    runs = flagged.filter("opens OR closes").selectExpr(
        "station_id",
        *value_cols,
        *carry,
        "id AS first_id",
        "created_at AS first_seen",
        f"{get_run_end('created_at')} AS last_seen",
        f"bigint({get_run_end('place')} - place + 1) AS readings",
        f"{get_run_end('next_time')} AS next_seen",
        "place = 1 AS leads",
        "opens",
    )
    return runs.filter("opens").drop("opens")


def _merge_boundary_runs(
    partial_runs: DataFrame, value_cols: Sequence[str], carry: Sequence[str]
) -> DataFrame:
    """Merge runs that span partition boundaries.

    Only a partition's first and last runs can cross a boundary, so only those are shuffled by station.
    """
    columns = [
        "station_id",
        *value_cols,
        *carry,
        "first_id",
        "first_seen",
        "last_seen",
        "readings",
        "next_seen",
    ]
    is_boundary = F.expr("leads OR next_seen IS NULL")
    window = Window.partitionBy("station_id").orderBy("first_seen", "first_id")
    state = F.struct(*value_cols)
    starts_run = ~(F.col("leads") & state.eqNullSafe(F.lag(state).over(window)))
    merged = (
        partial_runs.filter(is_boundary)
        .withColumns(
            {
                "opens": starts_run,
                "next_seen": F.coalesce("next_seen", F.lead("first_seen").over(window)),
            }
        )
        .withColumn(
            "run",
            F.count_if("opens").over(window.rowsBetween(Window.unboundedPreceding, 0)),
        )
        .groupBy("station_id", "run", *value_cols)
        .agg(
            *(
                F.expr(f"max(IF(opens, `{name}`, NULL)) AS `{name}`")
                for name in (*carry, "first_id")
            ),
            F.expr("min(first_seen) AS first_seen"),
            F.expr("max(last_seen) AS last_seen"),
            F.expr("sum(readings) AS readings"),
            F.expr(
                "IF(count(next_seen) = count(*), max(next_seen), NULL) AS next_seen"
            ),
        )
    )
    return (
        partial_runs.filter(~is_boundary)
        .select(*columns)
        .unionByName(merged.select(*columns))
    )
