"""Identify expired readings and archived polls, and use finalized availability rows in place of deleted readings."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velotide.functions.clock import INTERVAL_MINUTES, minutes, time_bucket, wall_clock
from velotide.operators.days import join_by_day
from velotide.operators.lookups import lookup_join
from velotide.operators.merge import with_stored
from velotide.plans.availability import combine_groups
from velotide.plans.snapshots import valid_entries
from velotide.schemas import AVAILABILITY, TableSpec

EXPIRED = "expired"

# Availability columns that are aggregated from readings.
_ROLLUP_COLUMNS = ("station_status", "available_bikes", "available_docks")


def filter_finalized(availability: DataFrame) -> DataFrame:
    """Return rows updated at or after the end of their interval. Only readings for these rows can expire."""
    return availability.filter(
        F.col("updated_at") >= F.col("time_interval") + minutes(INTERVAL_MINUTES)
    )


def uncovered(intervals: DataFrame, availability: DataFrame) -> DataFrame:
    """Return the `intervals` that have no finalized row in `availability`; see `filter_finalized`."""
    return join_by_day(
        intervals,
        filter_finalized(availability).hint("merge"),
        AVAILABILITY.key,
        "left_anti",
    )


def merge_finalized_intervals(groups: DataFrame, availability: DataFrame) -> DataFrame:
    """Merge status `groups` with finalized `availability` rows, whose source readings may have been deleted.

    A finalized row keeps its status, since it is no longer possible to tell whether a late reading was the interval's
    last. Readings with that status can lower its bike count and raise its dock count; duplicates have no effect.
    """
    key = AVAILABILITY.key
    joined = with_stored(
        groups, filter_finalized(availability).select(*key, *_ROLLUP_COLUMNS), key
    )
    status_matches = "stored IS NULL OR stored.station_status <=> station_status"
    merged = joined.selectExpr(
        *key,
        "IF(stored IS NULL, station_status, stored.station_status) AS station_status",
        f"least(stored.available_bikes, IF({status_matches}, available_bikes, NULL)) AS available_bikes",
        f"greatest(stored.available_docks, IF({status_matches}, available_docks, NULL)) AS available_docks",
        "latest",
    )
    return combine_groups(merged)


def restate_finalized(availability: DataFrame, intervals: DataFrame) -> DataFrame:
    """Return finalized rows whose status or counts differ from `intervals`, updated with the new values."""
    new_values = intervals.select(
        *AVAILABILITY.key, F.struct(*_ROLLUP_COLUMNS).alias("found")
    )
    joined = join_by_day(
        filter_finalized(availability), new_values.hint("merge"), AVAILABILITY.key
    )
    changed = joined.filter(~F.struct(*_ROLLUP_COLUMNS).eqNullSafe(F.col("found")))
    return changed.withColumns(
        {name: F.col("found")[name] for name in _ROLLUP_COLUMNS}
    ).drop("found")


def mark_readings(readings: DataFrame, held: DataFrame, cutoff: datetime) -> DataFrame:
    """Flag readings older than `cutoff` as `expired`, unless their interval is in `held`."""
    keyed = readings.withColumn("time_interval", time_bucket("created_at"))
    return _flag_expired(keyed, held.select(*AVAILABILITY.key), cutoff)


def find_unloaded_polls(archive: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the `id` of each archived poll with a valid entry that has no matching reading by station and time."""
    join_keys = ["station_id", "created_at"]
    entries = (
        valid_entries(archive.selectExpr("id", "data AS body", "created_at"))
        .select("id", *join_keys)
        .distinct()
    )
    return (
        entries.join(readings.select(join_keys).distinct(), join_keys, "left_anti")
        .select("id")
        .distinct()
    )


def mark_polls(archive: DataFrame, held: DataFrame, cutoff: datetime) -> DataFrame:
    """Flag archived polls older than `cutoff` as `expired`, unless their `id` is in `held`."""
    return _flag_expired(archive, held.select("id"), cutoff)


def count_rows_by_partition(
    tables: Mapping[TableSpec, DataFrame], cutoffs: Mapping[TableSpec, datetime]
) -> DataFrame:
    """Count total `rows` and `old` rows (those before their table's cutoff) per `table_name` and `dt`."""

    def project_partition_dates(spec: TableSpec) -> DataFrame:
        is_before_cutoff = (
            F.col(spec.dated_by) < wall_clock(cutoffs[spec])
            if spec in cutoffs
            else F.lit(False)
        )
        return (
            tables[spec]
            .select(F.lit(spec.name), F.to_date(spec.dated_by), is_before_cutoff)
            .toDF("table_name", "dt", "old")
        )

    combined = reduce(DataFrame.unionByName, map(project_partition_dates, tables))
    return combined.groupBy("table_name", "dt").agg(
        F.count("*").alias("rows"), F.count_if("old").alias("old")
    )


def compare_partition_counts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compute row count changes per table and date, assuming each table only gains rows or only loses them."""
    join_keys = ["table_name", "dt"]
    joined = (
        before.selectExpr(*join_keys, "rows AS rows_before")
        .join(after, join_keys, "full")
        .fillna(0)
    )
    return joined.selectExpr(
        *join_keys,
        "rows_before",
        "greatest(rows - rows_before, 0) AS rows_added",
        "greatest(rows_before - rows, 0) AS rows_removed",
        "old AS rows_held",
        "rows AS rows_after",
    )


def _flag_expired(df: DataFrame, held: DataFrame, cutoff: datetime) -> DataFrame:
    flagged = lookup_join(
        df, held.withColumn("held", F.lit(True)), held.columns, "left"
    )
    return flagged.withColumn(
        EXPIRED, F.isnull("held") & (F.col("created_at") < wall_clock(cutoff))
    ).drop("held")
